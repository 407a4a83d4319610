"""Tests for parsing and validating metric definitions."""

import pytest

from starmetrics import ModelError, RequestError, define_model, extend_model, load_model
from starmetrics.functions.formats import NumberFormat
from starmetrics.healthcare.star import CLAIMS_MODEL
from starmetrics.retail.star import SALES_FULL_MODEL, SALES_MODEL, SUPPORT_MODEL

TOTAL = {"name": "total", "sum": "amount"}


@pytest.mark.parametrize(
    ("model", "joins", "dimensions", "measures"),
    [
        (SALES_MODEL, 0, 5, 7),
        (SALES_FULL_MODEL, 0, 15, 8),
        (SUPPORT_MODEL, 0, 4, 4),
        (CLAIMS_MODEL, 5, 28, 20),
    ],
)
def test_bundled_models_are_complete_and_documented(model, joins, dimensions, measures):
    assert (len(model.joins), len(model.dimensions), len(model.measures)) == (
        joins,
        dimensions,
        measures,
    )
    assert all(measure.comment for measure in model.measures)


def test_only_sums_and_row_counts_are_additive():
    additive = [
        measure.name
        for measure in (*SUPPORT_MODEL.measures, *CLAIMS_MODEL.measures)
        if measure.additive
    ]
    assert additive == [
        "ticket_count",
        "open_tickets",
        "total_billed",
        "total_allowed",
        "total_paid",
        "total_patient_responsibility",
        "total_los_days",
        "surgical_revenue",
    ]


def test_claims_fields_resolve_by_name_display_name_and_synonym():
    for field in CLAIMS_MODEL.fields:
        for term in field.name, field.display_name, *field.synonyms:
            assert CLAIMS_MODEL.field(term.swapcase()) is field


def test_field_lookup_prefers_names_and_rejects_ambiguous_synonyms():
    dimensions = [
        {"name": "a", "synonyms": ["b", "place"]},
        {"name": "b", "synonyms": ["place"]},
    ]
    model = define_model({"source": "t", "dimensions": dimensions})
    assert model.field("B").name == "b"
    with pytest.raises(RequestError, match="could mean a or b"):
        model.field("place")


@pytest.mark.parametrize("key", ["on", "'on'"])
def test_join_condition_parses_with_quoted_or_unquoted_yaml_key(tmp_path, key):
    path = tmp_path / "visits.yaml"
    path.write_text(
        f"source: t\njoins:\n  - name: d\n    source: days\n    {key}: day = d.key\n"
    )
    model = load_model(str(path))
    assert (model.name, model.joins[0].on) == ("visits", "day = d.key")


def test_decimal_places_accepts_mapping():
    spec = {
        "type": "currency",
        "currency_code": "EUR",
        "decimal_places": {"type": "exact", "places": 1},
    }
    model = define_model({"source": "t", "measures": [TOTAL | {"format": spec}]})
    assert model.measure("total").format == NumberFormat("currency", 1, False, "EUR")


@pytest.mark.parametrize(
    ("expr", "function"),
    [
        ("SUM(a * b)", "sum"),
        ("COUNT(*) FILTER (WHERE x <> 'y')", "count"),
        ("count(DISTINCT t.id)", "count_distinct"),
        ("COUNT( DISTINCT id )", "sql"),
        ("COUNT(DISTINCT`id`)", "sql"),
        ("COUNT(DISTINCT a, b)", "sql"),
        ("SUM(DISTINCT a)", "sql"),
        ("SUM(a) - SUM(b)", "sql"),
        ("AVG(a)", "sql"),
    ],
)
def test_only_single_simple_call_is_parsed_as_known_aggregate(expr, function):
    model = define_model({"source": "t", "measures": [{"name": "m", "expr": expr}]})
    assert [part.function for part in model.measure("m").parts] == [function]


def test_derived_measure_resolves_forward_references_and_reuses_aggregates():
    measures = [{"name": "twice", "expr": "MEASURE(total) + measure(`Total`)"}, TOTAL]
    model = define_model({"source": "t", "measures": measures})
    assert model.measure_names == ["twice", "total"]
    assert model.measure("twice").parts == model.measure("total").parts


def test_extend_model_rejects_duplicate_measure():
    with pytest.raises(ModelError, match="more than once"):
        extend_model(SALES_MODEL, measures=[{"name": "Total_Revenue", "sum": "cost"}])


@pytest.mark.parametrize(
    ("definition", "message"),
    [
        ({"source": None}, "needs a 'source'"),
        ({"mesures": []}, "unknown key 'mesures'"),
        ({"measures": {"name": "m"}}, "must be a list"),
        ({"dimensions": ["day"]}, "must be a mapping"),
        ({"dimensions": [{"name": "_day"}]}, "reserved"),
        ({"dimensions": [{"name": "TOTAL"}], "measures": [TOTAL]}, "more than once"),
        ({"joins": [{"name": "d", "source": "d"}]}, "either 'using' or 'on'"),
        (
            {"joins": [{"name": "d", "source": "d", "using": ["k"], "on": "true"}]},
            "either 'using' or 'on'",
        ),
        (
            {"joins": [{"name": "source", "source": "d", "using": ["k"]}]},
            "more than once",
        ),
        ({"measures": [{"name": "m"}]}, "exactly one of"),
        ({"measures": [TOTAL | {"count": 1}]}, "exactly one of"),
        ({"measures": [TOTAL | {"type": "int"}]}, "cannot have both"),
        (
            {"measures": [{"name": "m", "expr": "sum(x)", "where": "y"}]},
            "cannot have both",
        ),
        (
            {"measures": [TOTAL, {"name": "m", "ratio": ["total"]}]},
            "numerator and a denominator",
        ),
        (
            {"measures": [TOTAL, {"name": "m", "ratio": ["total", "rows"]}]},
            "'rows' that it does not define",
        ),
        (
            {
                "measures": [
                    {"name": "a", "expr": "MEASURE(b)"},
                    {"name": "b", "expr": "MEASURE(a)"},
                ]
            },
            "circle",
        ),
        ({"measures": [TOTAL | {"format": {"type": "roman"}}]}, "format type"),
        (
            {
                "measures": [
                    TOTAL | {"format": {"type": "number", "decimal_places": -1}}
                ]
            },
            "decimal places",
        ),
    ],
)
def test_define_model_rejects_malformed_definitions(definition, message):
    with pytest.raises(ModelError, match=message):
        define_model({"source": "t"} | definition)


@pytest.mark.parametrize("text", ["source: [unclosed", "- a list", ""])
def test_load_model_rejects_invalid_files(tmp_path, text):
    (tmp_path / "model.yaml").write_text(text)
    with pytest.raises(ModelError):
        load_model(tmp_path / "model.yaml")
