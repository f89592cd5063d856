"""Helpers for building test inputs, and brute-force reference implementations."""

from collections import Counter
from fractions import Fraction
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from pairsift.functions.text import TRIM_CHARS
from pairsift.sources.tables import SCHEMAS, create_small_df

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "BOOLEAN": pa.bool_(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}


def arrow_schema(table_name):
    fields = (field_ddl.split() for field_ddl in SCHEMAS[table_name].split(","))
    return pa.schema([(name, _ARROW_TYPES[sql_type]) for name, sql_type in fields])


def read_rows(data_dir, table_name):
    arrow_table = pq.read_table(
        Path(data_dir) / f"{table_name}.parquet", columns=arrow_schema(table_name).names
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def append_part_file(data_dir, table_name, rows):
    """Append one Parquet part file to a table."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = arrow_schema(table_name)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def write_tables(data_dir, rows_by_table):
    for table_name, rows in rows_by_table.items():
        append_part_file(data_dir, table_name, rows)
    return str(data_dir)


def create_input_df(spark, table_name, rows):
    """Create a DataFrame from rows using the named input table's schema."""
    return create_small_df(spark, rows, SCHEMAS[table_name])


def column(spark, values, schema):
    """Create a single-column DataFrame from values."""
    return create_small_df(spark, [(value,) for value in values], schema)


def _to_comparable(value):
    if isinstance(value, float | Fraction):
        return round(float(value), 10)
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_to_comparable, value)) if isinstance(value, list | tuple) else value
    )


def to_multiset(rows):
    """Convert a DataFrame or an iterable of rows to a multiset, rounding floats to ten decimal places."""
    return Counter(
        map(_to_comparable, rows.collect() if hasattr(rows, "collect") else rows)
    )


def run_sql(data_dir, sql):
    """Run a DuckDB query over a directory of tables and return the column names and a multiset of rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            source = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{source}'"
            )
        result = connection.sql(sql).to_arrow_table()
    return result.column_names, to_multiset(result.to_pylist())


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_scan_metrics(df):
    """Execute a plain scan and return the number of files and rows it read."""
    df.collect()
    metrics = df._jdf.queryExecution().executedPlan().collectLeaves().head().metrics()
    return metrics.apply("numFiles").value(), metrics.apply("numOutputRows").value()


def record_return_values(monkeypatch, target, name):
    """Spy on a function and return a list that collects the return values of subsequent calls."""
    results, original = [], getattr(target, name)

    def spy(*args, **kwargs):
        results.append(original(*args, **kwargs))
        return results[-1]

    monkeypatch.setattr(target, name, spy)
    return results


def count_rows_per_partition(df):
    return [
        row["count"]
        for row in df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]


def write_text_files(directory, lines_by_name):
    for name, lines in lines_by_name.items():
        path = Path(directory) / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(directory)


def read_output_lines(output_dir):
    """Return the lines of a directory's part files, read in file name order."""
    return (
        b"".join(part.read_bytes() for part in sorted(Path(output_dir).glob("part-*")))
        .decode()
        .split("\n")[:-1]
    )


def snapshot_mtimes(directory):
    """Map every file under a directory to its modification time."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def count_qgrams(text, q=2):
    return Counter(text[start : start + q] for start in range(len(text) - q + 1))


def brute_force_similar_pairs(xs, ys, q=2, max_distance=Fraction(3, 20)):
    """Compare all pairs and return (x, y, common, union_size, distance) for those within `max_distance`."""
    x_qgrams_by_text, y_qgrams_by_text = (
        {text: count_qgrams(text, q) for text in texts if text and len(text) >= q}
        for texts in (xs, ys)
    )
    pairs = []
    for x, x_qgrams in x_qgrams_by_text.items():
        for y, y_qgrams in y_qgrams_by_text.items():
            intersection_size = sum(
                min(x_qgrams[qgram], y_qgrams[qgram])
                for qgram in x_qgrams.keys() & y_qgrams.keys()
            )
            union_size = len(x) + len(y) - 2 * (q - 1) - intersection_size
            if (
                union_size - intersection_size
            ) * max_distance.denominator <= union_size * max_distance.numerator:
                pairs.append(
                    (
                        x,
                        y,
                        intersection_size,
                        union_size,
                        Fraction(union_size - intersection_size, union_size),
                    )
                )
    return pairs


def split_title_sides(title_lines):
    """Split (line_id, file_name, line) rows into the sets of X entries and Y entries."""
    entries = {
        (file_name == "s2.txt", line.strip(TRIM_CHARS))
        for _, file_name, line in title_lines
    }
    return [
        {entry for is_y, entry in entries if is_y == select_y and len(entry) > 1}
        for select_y in (False, True)
    ]


def brute_force_greedy_matching(pairs, key):
    matched_x, matched_y, matches = set(), set(), []
    for pair in sorted(pairs, key=key):
        if pair[0] not in matched_x and pair[1] not in matched_y:
            matched_x.add(pair[0])
            matched_y.add(pair[1])
            matches.append(pair)
    return matches


def random_text(rng, length, alphabet="abcdefghijklmnopqrstuvwxyz"):
    return "".join(rng.choices(alphabet, k=length))


def add_random_typos(rng, text, num_edits, alphabet="abcdefghijklmnopqrstuvwxyz"):
    """Apply random insertions, deletions and substitutions to the text."""
    for _ in range(num_edits):
        position = rng.randrange(len(text) + 1)
        text = (
            text[:position]
            + random_text(rng, rng.randrange(2), alphabet)
            + text[position + rng.randrange(2) :]
        )
    return text
