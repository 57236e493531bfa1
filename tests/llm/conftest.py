import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.samples import DOCUMENTS, BENCHMARK_ITEMS, PAGES

# Column names the operators use internally, added to the inputs to expose collisions.
CONFLICTING_COLUMN_NAMES = "key kept document n_words node candidate carried score piece length part slot payload count".split()


def write_corpus(folder, documents, pages, items):
    def write_table(name, rows, schema):
        columns = {
            field: pa.array([row[i] for row in rows], dtype)
            for i, (field, dtype) in enumerate(schema.items())
        }
        extra_columns = {
            column: pa.array([column] * len(rows), pa.string())
            for column in CONFLICTING_COLUMN_NAMES
        }
        pq.write_table(pa.table(columns | extra_columns), folder / f"{name}.parquet")

    int64, string = pa.int64(), pa.string()
    document_rows = [
        (*row, None if row[2] is None else "web", row[1] and len(row[1]) or 0)
        for row in documents
    ]
    write_table(
        "documents",
        document_rows,
        {
            "doc_id": int64,
            "text": string,
            "lang": string,
            "source": string,
            "n_chars": int64,
        },
    )
    write_table("pages", pages, {"page_id": int64, "url": string, "html": string})
    write_table("benchmark", items, {"item_id": int64, "text": string})
    return str(folder)


@pytest.fixture(scope="session")
def corpus(tmp_path_factory):
    """Tables with nulls, empty and very long texts, duplicate rows and IDs, and extra columns."""
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), DOCUMENTS, PAGES, BENCHMARK_ITEMS * 2
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"), [], [], [])


@pytest.fixture(scope="session")
def as_documents(spark):
    def create_documents_df(texts):
        ids = pa.array(range(len(texts)), pa.int64())
        return spark.createDataFrame(
            pa.table({"doc_id": ids, "text": pa.array(texts, pa.string())})
        )

    return create_documents_df
