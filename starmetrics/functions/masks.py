"""Column masks and group-based masking policies."""

from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starmetrics.functions.sql import quoted


@dataclass(frozen=True)
class Mask:
    """A SQL expression template that partially redacts ``{value}``. All masks preserve nulls."""

    name: str
    data_type: str
    template: str

    def sql(self, value: str) -> str:
        return self.template.format(value=value)

    def register(self, spark: SparkSession) -> None:
        """Register the mask under its name as a temporary SQL function."""
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {quoted(self.name)}(value {self.data_type}) "
            f"RETURNS {self.data_type} RETURN {self.sql('value')}"
        )


MASK_SSN = Mask("mask_ssn", "STRING", "'***-**-' || right({value}, 4)")
MASK_DOB = Mask("mask_dob", "DATE", "trunc({value}, 'year')")
# Output the first initial and four asterisks, followed by the first space and the next word, if present.
MASK_NAME = Mask(
    "mask_patient_name",
    "STRING",
    "left({value}, 1) || '****' || regexp_extract({value}, ' [^ ]*', 0)",
)


@dataclass(frozen=True)
class MaskPolicy:
    """A mapping of columns to masks. Only members of ``exempt_group`` see unmasked values."""

    masks: Mapping[str, Mask]
    exempt_group: str = "admins"

    def exempts(self, groups: Collection[str]) -> bool:
        if isinstance(groups, str):
            raise TypeError("groups must be a collection of names, not one string")
        return self.exempt_group in groups

    def columns_sql(
        self, columns: Iterable[str], groups: Collection[str] = ()
    ) -> list[str]:
        """Return select expressions for the columns, masked as required for a member of ``groups``."""
        masks = (
            {}
            if self.exempts(groups)
            else {name.lower(): mask for name, mask in self.masks.items()}
        )
        select_list = []
        for column in columns:
            name, mask = quoted(column), masks.get(column.lower())
            select_list.append(f"{mask.sql(name)} AS {name}" if mask else name)
        return select_list

    def apply(self, df: DataFrame, groups: Collection[str] = ()) -> DataFrame:
        """Apply the masking policy to ``df`` for a member of ``groups``."""
        return df.selectExpr(*self.columns_sql(df.columns, groups))
