"""Helpers and edge-case rows for building small test corpora."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from spokehouse.sources.dataset import table_path

SCHEMAS = {
    "documents": dict(
        doc_id=pa.int64(),
        text=pa.string(),
        lang=pa.string(),
        source=pa.string(),
        n_chars=pa.int64(),
    ),
    "labels": dict(doc_id=pa.int64(), quality=pa.int32(), toxic=pa.int32()),
    "pages": dict(page_id=pa.int64(), url=pa.string(), html=pa.string()),
    "embeddings": dict(vec_id=pa.int64(), embedding=pa.list_(pa.float32())),
}

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = """doc row score size rank shard block fingerprint leader origin ids decoded held_out lang_pred n_words kept
host rule verdict risk gram line runs deleted_lines mentions taken spans weight lot odd.name""".split()


def table(name, rows, clashing=False):
    """Build an Arrow table from tuples holding the schema's leading columns."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name], row)) for row in rows], pa.schema(SCHEMAS[name])
    )
    for column in CONFLICTING_COLUMNS * clashing:
        arrow_table = arrow_table.append_column(
            column, pa.array(["extra"] * len(arrow_table), pa.string())
        )
    return arrow_table


def write_corpus(output_dir, **tables):
    """Write every corpus table with extra, conflicting columns. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            table(name, tables.get(name, []), clashing=True),
            table_path(output_dir, name),
        )
    return str(output_dir)


def read_input_rows(data_root, name, dataset="sf0.001"):
    rows = pq.read_table(
        table_path(f"{data_root}/{dataset}", name), columns=list(SCHEMAS[name])
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def run_sql(data_dir, statement):
    with duckdb.connect() as connection:
        for name, columns in SCHEMAS.items():
            connection.read_parquet(table_path(data_dir, name)).select(
                *columns
            ).create_view(name)
        cursor = connection.execute(statement)
        return [
            dict(zip([column[0] for column in cursor.description], row))
            for row in cursor.fetchall()
        ]


def random_text(seed, num_words=40, alphabet="aeinorst"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "7",
    "One",
    "two WORDS",
    "İstanbul ÉCOLE KelvinK no break here\x1c\x85 \x00 😀😀 日本語",
    "again " * 30,
    "a line\r\na line\n\na line\n \n \na line\r\n",
    "\n\nit's we'll <|endoftext|> #*$%&|<>   trailing   ",
    random_text(0, 120_000),
    "x" * 100_000,
]

# Unique ids with edge-case values in the other columns.
EDGE_CASE_DOCUMENTS = [
    (10_000 + n, text, [None, "en"][n % 2], [None, "src1", ""][n % 3])
    for n, text in enumerate(EDGE_CASE_TEXTS)
]

# Duplicate rows, one id with two different texts, and null ids.
DIRTY_DOCUMENTS = [
    *[(20_000, random_text(1), "en", "src1")] * 3,
    (20_001, random_text(2), "en", "src1"),
    (20_001, random_text(3), "en", "src2"),
    (None, random_text(4), "en", "src1"),
    (None, random_text(1), None, None),
    (None, None, None, None),
]
