"""';'-delimited lab files: read, write, and parse delivered lines.

Two kinds of input are handled.

* Files on storage are read with Spark's CSV reader: with an inferred schema
  for training files, or with the training schema imposed by position on
  held-out files, as the original job did.
* Delivered files kept as a table of lines (``file_name``, ``line_no``,
  ``line``) are parsed with Catalyst string functions, one line per row. The
  only per-file information a line needs is its file's header, which is one
  small row per file; lines meet their header through an equi-join on
  ``file_name`` that adaptive execution broadcasts when the header table is
  small and splits when a file is huge.

Conventions for delivered lines: line 1 of a file is its header; one
trailing carriage return is dropped from every line; blank lines and lines
equal to the file's header are not data.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from gradeflow.functions import cells as C

ROLE_NAMES = ("train", "validation", "test")

_TYPES = {"int": IntegerType(), "bigint": LongType(), "double": DoubleType(), "string": StringType()}


# --- files on storage -------------------------------------------------------


def read_delimited(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: StructType | None = None,
    check_header: bool = False,
) -> DataFrame:
    """Read ';' files with a header.

    Without ``schema`` the column types are inferred (one extra pass). With
    it, columns bind by position and a cell that does not parse becomes null;
    ``check_header`` makes a header whose names differ from the schema an
    error instead. Names taken from the header lose their double quotes and
    surrounding spaces, so files quoted in different ways agree.
    """
    reader = spark.read.option("header", True).option("sep", C.SEPARATOR).option("mode", "PERMISSIVE")
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema).option("enforceSchema", not check_header)
    rows = reader.csv(path)
    if schema is None:
        rows = rows.toDF(*[name.replace('"', "").strip(" ") for name in rows.columns])
    return rows


def export_delimited(spark: SparkSession, df: DataFrame, path: str, replace: bool = False) -> DataFrame:
    """Write ``df`` as ';' files with a header (``replace`` replaces earlier
    output at ``path``; otherwise an existing path is an error) and return
    the files read back with ``df``'s own schema.

    Doubles are written in their shortest round-trip form, so every value
    reads back exactly.
    """
    mode = "overwrite" if replace else "errorifexists"
    df.write.mode(mode).option("header", True).option("sep", C.SEPARATOR).csv(path)
    return read_delimited(spark, path, schema=df.schema)


# --- delivered lines --------------------------------------------------------


def prepared_lines(lines: DataFrame) -> DataFrame:
    """Lines with the trailing carriage return dropped and the file's role."""
    return lines.select(
        "file_name",
        "line_no",
        "line",
        C.drop_trailing_cr("line").alias("text"),
        C.file_role("file_name").alias("role"),
    )


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: its role, header text and cleaned column names."""
    return prepared_lines(lines).filter(F.col("line_no") == 1).select(
        "file_name", "role", F.col("text").alias("header_text"), C.header_names("text").alias("names")
    )


def training_header(lines: DataFrame) -> list[str]:
    """Column names of the training files, which must all share one header.

    Only the distinct header rows (at most two are fetched) reach the driver.
    """
    found = (
        file_headers(lines)
        .filter(F.col("role") == "train")
        .select("names")
        .distinct()
        .limit(2)
        .collect()
    )
    if not found:
        raise ValueError("no training file among the delivered lines")
    if len(found) > 1:
        raise ValueError("training files disagree on their header")
    return list(found[0]["names"])


def classified_lines(
    lines: DataFrame, headers: DataFrame | None = None, include_header: bool = False
) -> DataFrame:
    """Lines with their file's header attached and flags for blank lines,
    repeated headers and data lines; line 1 is left out unless
    ``include_header`` (then every flag is false for it).

    ``headers`` (as ``file_headers`` returns them, possibly with more per-file
    columns, which are carried along) defaults to the headers among
    ``lines``; a stream passes the headers of all files seen so far.
    """
    if headers is None:
        headers = file_headers(lines)
    headers = headers.select(*[c for c in headers.columns if c != "role"])
    body = prepared_lines(lines)
    if not include_header:
        body = body.filter(F.col("line_no") > 1)
    joined = body.join(headers, "file_name", "left")
    after_header = F.col("line_no") > 1
    blank = after_header & (F.trim(F.col("text")) == "")
    repeat = after_header & ~blank & F.coalesce(F.col("text") == F.col("header_text"), F.lit(False))
    return joined.select(
        "*",
        blank.alias("is_blank"),
        repeat.alias("is_repeated_header"),
        (after_header & ~blank & ~repeat).alias("is_data"),
    )


def data_lines(lines: DataFrame, roles: Sequence[str] = ROLE_NAMES) -> DataFrame:
    """Data lines of files in the given roles, split into cells."""
    c = classified_lines(lines).filter(F.col("is_data") & F.col("role").isin(*roles))
    return c.select("file_name", "line_no", "role", "text", "names", C.split_cells("text").alias("cells"))


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Column names and types of the training files.

    A column is ``int`` if every non-empty cell is a whole number within 32
    bits, else ``bigint`` within 64 bits, else ``double`` if every cell is a
    number or 'NaN', else ``string``; a column with no non-empty cell is
    ``string``. One aggregate over the training data lines; one row per
    column: ordinal, column_name, inferred_type.
    """
    names = training_header(lines)
    rows = data_lines(lines, roles=("train",))
    aggs: list[Column] = []
    for i in range(len(names)):
        cell = C.cell_at(F.col("cells"), i + 1)
        filled = cell.isNotNull() & (cell != "")
        aggs += [
            F.count_if(filled).alias(f"n{i}"),
            F.count_if(filled & ~C.parses_as(cell, "int")).alias(f"i{i}"),
            F.count_if(filled & ~C.parses_as(cell, "bigint")).alias(f"l{i}"),
            F.count_if(filled & ~C.parses_as(cell, "double")).alias(f"d{i}"),
        ]
    wide = rows.agg(*aggs)

    def kind(i: int) -> Column:
        return (
            F.when(F.col(f"n{i}") == 0, F.lit("string"))
            .when(F.col(f"i{i}") == 0, F.lit("int"))
            .when(F.col(f"l{i}") == 0, F.lit("bigint"))
            .when(F.col(f"d{i}") == 0, F.lit("double"))
            .otherwise(F.lit("string"))
        )

    out = F.array(
        *[
            F.struct(F.lit(i + 1).alias("ordinal"), F.lit(n).alias("column_name"), kind(i).alias("inferred_type"))
            for i, n in enumerate(names)
        ]
    )
    return wide.select(F.inline(out))


def inferred_schema(lines: DataFrame) -> list[tuple[str, str]]:
    """The training schema as (name, type) pairs, one per column."""
    rows = infer_column_types(lines).orderBy("ordinal").collect()
    return [(r["column_name"], r["inferred_type"]) for r in rows]


def as_struct(schema: Sequence[tuple[str, str]]) -> StructType:
    """(name, type) pairs as a Spark schema, e.g. to read delivered files on
    storage with ``read_delimited`` using a schema inferred from lines."""
    return StructType([StructField(n, _TYPES[t], True) for n, t in schema])


def read_lines_by_position(
    lines: DataFrame, schema: Sequence[tuple[str, str]], roles: Sequence[str] = ("validation", "test")
) -> DataFrame:
    """Data lines of files in ``roles`` bound by position to ``schema``.

    Header names are ignored. Missing trailing cells are null and extra cells
    are dropped; a trimmed cell that is empty or does not parse as its
    column's type is null ('NaN' is NaN in a double column, null in a whole
    number column).
    """
    rows = data_lines(lines, roles)
    cols = [C.parse_as(C.cell_at(F.col("cells"), i + 1), t).alias(n) for i, (n, t) in enumerate(schema)]
    return rows.select("role", "file_name", "line_no", *cols)


def header_report(lines: DataFrame) -> DataFrame:
    """Each file's header against the training header.

    One row per file: file_name, role, header_cells, matches (same names in
    the same order) and first_mismatch (1-based position of the first
    differing or missing name, null when it matches).
    """
    reference = F.array(*[F.lit(n) for n in training_header(lines)])
    names = F.col("names")
    width = F.greatest(F.size(names), F.size(reference))
    same = F.transform(
        F.sequence(F.lit(1), width),
        lambda i: F.coalesce(F.try_element_at(names, i) == F.try_element_at(reference, i), F.lit(False)),
    )
    first = F.array_position(same, False).cast("int")
    headers = file_headers(lines)
    matches = first == 0
    return headers.select(
        "file_name",
        "role",
        F.size(names).cast("int").alias("header_cells"),
        matches.alias("matches"),
        F.when(~matches, first).alias("first_mismatch"),
    )


def parse_report(lines: DataFrame, schema: Sequence[tuple[str, str]] | None = None) -> DataFrame:
    """Parse problems per delivered file, read by position with ``schema``, or
    with the types inferred from the training files.

    One row per file: data_lines, blank_lines, repeated_headers (header lines
    after line 1), short_lines and long_lines (fewer or more cells than the
    schema), empty_cells and bad_cells (over the schema's cells only), and
    repeated_lines (data lines equal to the line before).
    """
    schema = schema or inferred_schema(lines)
    width = len(schema)
    classified = classified_lines(lines, include_header=True)
    # The line before is found by an equi-join on (file_name, line_no), which
    # spreads evenly across tasks however large one file is.
    previous = prepared_lines(lines).select(
        "file_name", (F.col("line_no") + 1).alias("line_no"), F.col("text").alias("previous_text")
    )
    rows = classified.join(previous, ["file_name", "line_no"], "left")
    cells = C.split_cells("text")
    n_cells = F.size(cells)
    empties: list[Column] = []
    bads: list[Column] = []
    for i, (_, t) in enumerate(schema):
        cell = C.cell_at(cells, i + 1)
        empties.append(F.when(cell == "", 1).otherwise(0))
        bads.append(F.when((cell != "") & ~C.parses_as(cell, t), 1).otherwise(0))
    data = F.col("is_data")

    def total(parts: list[Column]) -> Column:
        out = parts[0]
        for p in parts[1:]:
            out = out + p
        return out

    return rows.groupBy("file_name").agg(
        F.count_if(data).alias("data_lines"),
        F.count_if(F.col("is_blank")).alias("blank_lines"),
        F.count_if(F.col("is_repeated_header")).alias("repeated_headers"),
        F.count_if(data & (n_cells < width)).alias("short_lines"),
        F.count_if(data & (n_cells > width)).alias("long_lines"),
        F.sum(F.when(data, total(empties)).otherwise(0)).cast("long").alias("empty_cells"),
        F.sum(F.when(data, total(bads)).otherwise(0)).cast("long").alias("bad_cells"),
        F.count_if(data & (F.col("text") == F.col("previous_text"))).alias("repeated_lines"),
    )


def ingest_by_header(
    lines: DataFrame, measurements: Sequence[str], label: str, headers: DataFrame | None = None
) -> DataFrame:
    """Every data line, typed by header name or quarantined with a reason.

    A data line is clean when its file's header holds exactly the expected
    names (in any order), it has that many cells, every measurement cell is
    empty (null), a '.'-decimal number or 'NaN', and the label cell is a whole
    number. Cells are trimmed of spaces and bind by name, so files that swap
    columns parse correctly.

    One row per data line: status ('clean' or 'quarantined'), file_name,
    line_no, the typed values (null when quarantined), line and reason (both
    null when clean).
    ``headers`` works as in ``classified_lines``.
    """
    targets = list(measurements) + [label]
    if headers is None:
        headers = file_headers(lines)
    # Where each expected name sits in the file's header, computed once per
    # file and carried through the one join of lines with their header.
    positions = F.array(*[F.array_position(F.col("names"), t).cast("int") for t in targets])
    headers = headers.withColumn("positions", positions).withColumn(
        "header_ok", (F.size("names") == len(targets)) & F.forall("positions", lambda p: p > 0)
    )
    body = classified_lines(lines, headers).filter("is_data")
    rows = body.select("file_name", "line_no", "line", "positions", "header_ok", C.split_cells("text").alias("cells"))

    def cell(k: int) -> Column:
        return F.when(F.col("header_ok"), C.cell_at(F.col("cells"), F.col("positions")[k]))

    all_measurements_ok = F.lit(True)
    for k in range(len(measurements)):
        all_measurements_ok = all_measurements_ok & ((cell(k) == "") | C.is_number_or_nan(cell(k)))
    label_ok = C.parse_int(cell(len(measurements))).isNotNull()
    reason = (
        F.when(~F.coalesce(F.col("header_ok"), F.lit(False)), F.lit("header_mismatch"))
        .when(F.size("cells") != len(targets), F.lit("cell_count"))
        .when(~F.coalesce(all_measurements_ok, F.lit(False)), F.lit("bad_measurement"))
        .when(~F.coalesce(label_ok, F.lit(False)), F.lit("bad_label"))
    )
    tagged = rows.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    return tagged.select(
        F.when(ok, F.lit("clean")).otherwise(F.lit("quarantined")).alias("status"),
        "file_name",
        "line_no",
        *[F.when(ok, C.parse_double(cell(k))).alias(m) for k, m in enumerate(measurements)],
        F.when(ok, C.parse_int(cell(len(measurements)))).alias(label),
        F.when(~ok, F.col("line")).alias("line"),
        "reason",
    )


def clean_rows(ingested: DataFrame, measurements: Sequence[str], label: str) -> DataFrame:
    """The clean typed rows of an ingest."""
    return ingested.filter(F.col("status") == "clean").select("file_name", "line_no", *measurements, label)


def quarantined_lines(ingested: DataFrame) -> DataFrame:
    """The quarantined lines of an ingest, with their reasons."""
    return ingested.filter(F.col("status") == "quarantined").select("file_name", "line_no", "line", "reason")
