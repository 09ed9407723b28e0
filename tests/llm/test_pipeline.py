"""End-to-end tests for the five pipeline stages, using sample data with injected test cases."""

import pytest
from pyspark.sql import DataFrame

import corpus_pipeline
from lanelog.llm.corpus import read_table
from tests.builders import make_df
from tests.llm.test_decontamination import reference_search
from tests.llm.texts import collect_by_doc, read_sample_column, with_conflicting_columns

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


@pytest.fixture(scope="module")
def planted(sample_data) -> dict[str, str | None]:
    """Return test texts by case name, built from lines of high-quality sample documents."""
    texts, languages = (
        read_sample_column(sample_data, "documents", c) for c in ("text", "lang")
    )
    labels = read_sample_column(sample_data, "labels", "quality")
    high_quality_texts = [
        texts[i] for i, label in labels.items() if label and languages[i] == "en"
    ]
    questions = read_sample_column(sample_data, "benchmark", "text", key="item_id")
    hits = reference_search(
        dict(enumerate(high_quality_texts)), list(questions.items()), 13
    )
    uncontaminated_texts = [
        text for i, text in enumerate(high_quality_texts) if not hits[i][1]
    ]
    lines = [
        max(text.splitlines(), key=len)
        for text in uncontaminated_texts
        if len(text) > 1000
    ]
    question = questions[2]
    clean_text = "\n".join(lines[:40])
    return {
        "clean": clean_text,
        "null": None,
        "no letters": "1234 5678",
        "junk": "\n".join(lines[40:44]).upper().replace(" ", "!! "),
        "copy": clean_text,
        "near copy": f"{clean_text} The.",
        "contaminated": f"{lines[44]}\n{question}",
        "quoting": "\n".join([*lines[45:75], question]),
    }


def test_each_stage_drops_expected_cases_and_keeps_clean_documents(
    spark, sample_data, planted, tmp_path
):
    case_names = dict(enumerate(planted, 10**6))
    texts = zip(case_names, planted.values())
    rows = [(doc_id, text, None, None, text and len(text)) for doc_id, text in texts]
    sample_df = read_table(spark, sample_data, "documents")
    docs = with_conflicting_columns(
        sample_df.union(make_df(DOCUMENT_SCHEMA, rows + rows[:1])),
        "score",
        "fingerprint",
    )
    columns, results = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, sample_data).write.parquet(f"{tmp_path}/{name}")
        results.append(docs := spark.read.parquet(f"{tmp_path}/{name}"))

    def collect_case_names(result: DataFrame) -> set[str]:
        return {
            case_names[row.doc_id]
            for row in result.where("doc_id >= 1000000").collect()
        }

    remaining_cases = [set(planted), *map(collect_case_names, results)]
    assert [
        before - after for before, after in zip(remaining_cases, remaining_cases[1:])
    ] == [
        {"null", "no letters"},
        {"junk"},
        {"copy", "near copy"},
        {"contaminated"},
        set(),
    ]
    assert all(result.columns == columns for result in results[:-1])
    cleaned = collect_by_doc(results[-2], "text", "n_chars")
    assert cleaned[10**6] == (planted["clean"], len(planted["clean"]))
    assert cleaned[max(case_names)][1] < len(planted["quoting"]) - 50
    assert collect_by_doc(results[-1], "round_trip") == dict.fromkeys(cleaned, True)
    assert len(cleaned) > 0.7 * sample_df.count()


def test_empty_corpus_produces_no_tokens(spark, sample_data, tmp_path):
    for table in ("documents", "labels", "benchmark"):
        read_table(spark, sample_data, table).limit(0).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    tokens_df = corpus_pipeline.run(spark, str(tmp_path))
    assert tokens_df.collect() == [] and "token_ids" in tokens_df.columns
