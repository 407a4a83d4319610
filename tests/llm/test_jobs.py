"""End-to-end tests for the corpus jobs and pipeline."""

import html
import re
import zlib
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from starmetrics import Tables, session
from starmetrics.jobs import expected_sql
from starmetrics.llm import jobs
from starmetrics.llm.__main__ import JOBS, main
from tests.helpers import assert_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, SCHEMAS, TextGenerator, write_corpus

# Output and intermediate column names used by the operators.
CLASHING_NAMES = """
    score n_words n_lines kept_text dropped_lines removed_spans items hit_spans contaminated token_ids labels
    mentions version fingerprint component_id is_copy host shard blocks digest node example _row _result _found
""".split()


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    """Write edge-case tables of nine rows each, with nulls, a duplicate row and extra columns."""
    base_dir = tmp_path_factory.mktemp("plain")
    output_dir = tmp_path_factory.mktemp("odd")
    rows = [*zip([0, 1, 2, None, 4, 5, 6, 7], EDGE_CASE_TEXTS), (7, EDGE_CASE_TEXTS[7])]
    write_corpus(
        base_dir,
        documents=[{"doc_id": key, "text": text} for key, text in rows],
        labels=[
            {
                "doc_id": key,
                "quality": key and key % 2,
                "toxic": 1 if key == 7 else None,
            }
            for key, _ in rows
        ],
        benchmark=[{"item_id": key, "text": text} for key, text in rows[:4]],
        embeddings=[
            {"vec_id": key, "embedding": [1.0] if text else None, "label": key and 1}
            for key, text in rows
        ],
        pages=[{"page_id": key, "url": text, "html": text} for key, text in rows],
    )
    for name in SCHEMAS:
        extra_columns = {column: lit("extra") for column in [*CLASHING_NAMES, "a.b c"]}
        Tables(spark, str(base_dir))[name].withColumns(extra_columns).write.parquet(
            str(output_dir / f"{name}.parquet")
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def no_rows_dir(spark, tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("no rows"))


@pytest.mark.parametrize("name", JOBS)
def test_job_preserves_row_count_on_edge_case_and_empty_tables(
    spark, odd_dir, no_rows_dir, name
):
    with ThreadPoolExecutor() as pool:
        edge_cases, empty = pool.map(
            lambda data_dir: JOBS[name](spark, data_dir).toArrow(),
            [odd_dir, no_rows_dir],
        )
    assert (len(edge_cases), len(empty)) == (9, 0)
    assert edge_cases.schema.types == empty.schema.types and "extra" not in str(
        edge_cases.to_pylist()
    )


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if expected_sql(job)]
)
def test_job_matches_expected_sql(spark, sample_dir, name):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(expected_sql(JOBS[name]))
        result = JOBS[name](spark, sample_dir)
        assert result.columns == expected.columns
        assert_rows(result, expected.fetchall())


@pytest.mark.parametrize(
    ("job", "label", "fold", "folds", "accuracy"),
    [
        (jobs.quality_scores, "quality", 0, 5, 0.99),
        (jobs.toxicity_scores, "toxic", 1, 3, 0.98),
    ],
)
def test_held_out_accuracy(spark, sample_data, job, label, fold, folds, accuracy):
    data_dir = str(sample_data / "sf0.1")
    rows = (
        job(spark, data_dir).join(Tables(spark, data_dir)["labels"], "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        for row in rows
    )
    is_correct = [row.predicted == row[label] for row in rows if row.held_out]
    assert sum(is_correct) >= accuracy * len(is_correct)


@pytest.mark.parametrize(
    ("job", "fold", "folds"),
    [(jobs.quality_scores, 0, 5), (jobs.toxicity_scores, 1, 3)],
)
def test_scores_ignore_held_out_labels_language_and_source(
    spark, sample_data, tmp_path, job, fold, folds
):
    tables = Tables(spark, str(sample_data / "sf0.001"))
    labels, docs = (
        tables[name].toArrow().to_pylist() for name in ("labels", "documents")
    )
    for row in labels:
        if zlib.crc32(str(row["doc_id"]).encode()) % folds == fold:
            row |= {"quality": 1 - row["quality"], "toxic": 1 - row["toxic"]}
    modified_dir = write_corpus(
        tmp_path,
        labels=labels,
        documents=[row | {"lang": "x", "source": "y"} for row in docs[::-1]],
    )
    assert_rows(job(spark, modified_dir), job(spark, str(tables.folder)))


def test_html_extraction_matches_sample_articles(spark, sample_dir):
    def extract_article(page_html):
        blocks = re.split(
            r"</?(?:p|h1)>",
            re.search(r"<article>(.*)</article>", page_html, re.DOTALL)[1],
        )
        texts = (
            " ".join(html.unescape(re.sub(r"<\w+>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    pages = Tables(spark, sample_dir)["pages"].collect()
    expected = [
        (
            page.page_id,
            page.url,
            extract_article(page.html),
            len(extract_article(page.html)),
        )
        for page in pages
    ]
    assert_rows(jobs.html_extraction(spark, sample_dir).drop("n_repeated"), expected)


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    generator = TextGenerator(17)
    boilerplate = generator.text(12).capitalize()
    question = generator.text(20)
    clean_texts = [
        generator.text(generator.randint(60, 300)).capitalize() + "." for _ in range(40)
    ]
    texts = [
        *clean_texts,
        *(" $$$ ".join(generator.words(50)).upper() for _ in range(20)),
    ]
    texts[:5] = [f"{text}\n{boilerplate}" for text in clean_texts[:5]]
    # Document 60 only becomes a duplicate after the boilerplate line is removed from document 0.
    texts += [clean_texts[0], f"{generator.text(100)} {question}."]
    data_dir = write_corpus(
        tmp_path,
        documents=[
            {"doc_id": key, "text": text, "n_chars": len(text)}
            for key, text in enumerate(texts)
        ],
        labels=[{"doc_id": key, "quality": int(key < 40)} for key in range(60)],
        benchmark=[{"item_id": 1, "text": question}],
    )
    docs, ids_per_stage = Tables(spark, data_dir)["documents"], []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, data_dir).write.parquet(str(tmp_path / name))
        input_docs, docs = docs, spark.read.parquet(str(tmp_path / name))
        assert docs.dtypes == input_docs.dtypes
        ids_per_stage.append(sorted(row.doc_id for row in docs.collect())[39:])
    assert ids_per_stage == [[39, 60, 61], [39, 60, 61], [39, 61], [39]]
    expected = [*clean_texts[:4], *texts[4:40]]
    assert_rows(
        docs.select("doc_id", "text", "n_chars"),
        [(key, text, len(text)) for key, text in enumerate(expected)],
    )
    assert_rows(corpus_pipeline.run(spark, data_dir), jobs.tokenise_documents(docs))


@pytest.mark.parametrize(
    ("stage", "rows"), list(zip(dict(corpus_pipeline.STAGES), [None, 9, 5, 8, 9]))
)
def test_stage_handles_edge_cases_and_preserves_extra_columns(
    spark, odd_dir, stage, rows
):
    docs = Tables(spark, odd_dir)["documents"]
    result = dict(corpus_pipeline.STAGES)[stage](spark, docs, odd_dir).collect()
    assert len(result) == rows if rows else all(row.text.strip() for row in result)
    assert stage == "bpe_encoding" or set(result) <= set(docs.collect())


def test_pipeline_handles_empty_tables(spark, no_rows_dir):
    assert corpus_pipeline.run(spark, no_rows_dir).collect() == []


def test_cli_writes_job_output(spark, configure, odd_dir, tmp_path):
    # Prevent the CLI from leaking these settings into the shared Spark session.
    configure(session.DEFAULTS)
    main(["line_dedup", "--data", odd_dir, "--output", str(tmp_path / "result")])
    assert spark.read.parquet(str(tmp_path / "result")).count() == 9
