"""Dictionary encoding of labels, so that shuffles and hash tables hold integers instead of strings."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from starmetrics.functions.sql import quoted


@dataclass(frozen=True)
class EncodedLookup:
    """A small lookup table with an integer code for each combination of its labels.

    ``table`` is the lookup's reference in a FROM clause, and ``labels`` maps each key to its label column.
    """

    alias: str
    table: str
    labels: Mapping[str, str]

    @property
    def name(self) -> str:
        """The name of the encoded lookup's CTE, referenced by the query passed to ``decode_labels_sql``."""
        return quoted(f"_numbered_{self.alias}")

    @property
    def number(self) -> str:
        return f"_number_{self.alias}"

    def definition_sql(self) -> str:
        """Build the CTE. Equal labels share a code, and all-null labels get a null code, like an unmatched fact row."""
        columns = list(map(quoted, self.labels.values()))
        all_null_sql = " AND ".join(f"{column} IS NULL" for column in columns)
        code_sql = f"if({all_null_sql}, NULL, dense_rank() OVER (ORDER BY {', '.join(columns)}))"
        return f"{self.name} AS (SELECT *, {code_sql} AS {quoted(self.number)} FROM {self.table})"

    def join_labels_sql(self) -> str:
        code_col = quoted(self.number)
        labels_sql = ", ".join(
            f"{quoted(column)} AS {quoted(key)}" for key, column in self.labels.items()
        )
        return f"LEFT JOIN (SELECT DISTINCT {code_col}, {labels_sql} FROM {self.name}) USING ({code_col})"


def decode_labels_sql(grouped_sql: str, lookups: Sequence[EncodedLookup]) -> str:
    """Wrap ``grouped_sql``, which groups by the lookups' codes, in a query that joins the labels back.

    Codes are reassigned on every run. No broadcast is forced, since a lookup table may have grown.
    """
    if not lookups:
        return grouped_sql
    ctes = ", ".join(lookup.definition_sql() for lookup in lookups)
    return f"WITH {ctes} SELECT * FROM ({grouped_sql}) {' '.join(lookup.join_labels_sql() for lookup in lookups)}"
