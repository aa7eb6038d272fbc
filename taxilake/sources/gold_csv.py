"""Gold KPI tables as CSV folders: writing them, and reading exported folders back typed.

Exported folders are read as lines, not with the CSV reader: a header
repeated in mid-file would otherwise become an all-null row indistinguishable
from a row of empty fields. The same line parser serves a table of
already-collected lines (path, line_no, line) and folders on storage.

A file counts when its name ends in '.csv' and starts with neither '.' nor
'_' (Spark's own checksum and marker files); a trailing carriage return is
removed; empty lines and lines equal to the folder's header are dropped;
fields are split on commas and typed by the folder's header, an empty field
being null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxilake.operators.ordering import number_rows
from taxilake.schemas import (
    DEMAND_KPI,
    FINANCE_KPI,
    HOUR,
    KPI_FOLDERS,
    KPI_SCHEMAS,
    OPERATIONS_KPI,
    PASSENGERS,
    TRIPS,
    ZONE,
)


def export_order(folder: str) -> list[Column]:
    """Sort order a Gold table is exported in."""
    return {
        FINANCE_KPI: [F.asc_nulls_last(HOUR)],
        OPERATIONS_KPI: [F.asc_nulls_last(PASSENGERS)],
        DEMAND_KPI: [F.desc_nulls_last(TRIPS), F.asc_nulls_last(ZONE)],
    }[folder]


HEADERS = {kpi: ",".join(schema.fieldNames()) for kpi, schema in KPI_SCHEMAS.items()}

# Typed columns of the parsed lines, in output order.
PARSED_FIELDS = (
    (HOUR, "int"),
    ("ingreso_total", "double"),
    ("propina_promedio", "double"),
    (PASSENGERS, "double"),
    ("duracion_promedio_min", "double"),
    ("distancia_promedio_km", "double"),
    (ZONE, "bigint"),
    (TRIPS, "bigint"),
)


def write_kpi_csv(kpi: DataFrame, path: str, folder: str) -> None:
    """Write one KPI table as a CSV folder with a header, replacing earlier output.

    The range-partitioned sort keeps export order across part files
    (part-00000 holds the first rows); null is written as an empty field.
    """
    kpi.orderBy(*export_order(folder)).write.mode("overwrite").csv(path, header=True)


def read_kpi_csv(spark: SparkSession, path: str, folder: str) -> DataFrame:
    """Read a KPI CSV folder with its declared schema (header skipped per file)."""
    return spark.read.schema(KPI_SCHEMAS[folder]).option("pathGlobFilter", "*.csv").csv(path, header=True)


def assert_same_rows(written: DataFrame, read_back: DataFrame, name: str) -> None:
    """Raise unless both tables hold the same rows as multisets, nulls included.

    ``exceptAll`` compares null-safely and counts duplicates; both
    directions are needed for multiset equality.
    """
    cols = written.columns
    missing = written.exceptAll(read_back.select(*cols)).count()
    extra = read_back.select(*cols).exceptAll(written).count()
    if missing or extra:
        raise AssertionError(f"{name}: {missing} rows lost and {extra} rows added in the CSV round trip")


def _is_csv_part(file_name: Column) -> Column:
    return file_name.endswith(".csv") & ~file_name.startswith(".") & ~file_name.startswith("_")


def kept_csv_lines(lines: DataFrame) -> DataFrame:
    """CSV data lines of each KPI folder: kpi, path, line_no, line (headers and empty lines dropped)."""
    parts = F.split(F.col("path"), "/")
    text = F.regexp_replace(F.col("line"), "\r$", "")
    header = F.coalesce(*[F.when(F.col("kpi") == k, F.lit(h)) for k, h in HEADERS.items()])
    return (
        lines.select(
            F.element_at(parts, -2).alias("kpi"),
            F.element_at(parts, -1).alias("_file"),
            "path",
            "line_no",
            text.alias("line"),
        )
        .where(F.col("kpi").isin(*KPI_FOLDERS) & _is_csv_part(F.col("_file")))
        .where((F.col("line") != "") & (F.col("line") != header))
        .drop("_file")
    )


def _typed_fields(kpi: Column, line: Column) -> list[Column]:
    fields = F.split(line, ",", -1)
    positions = {k: {name: i for i, name in enumerate(KPI_SCHEMAS[k].fieldNames())} for k in KPI_FOLDERS}
    out = []
    for name, sql_type in PARSED_FIELDS:
        branches = None
        for k in KPI_FOLDERS:
            if name in positions[k]:
                raw = F.get(fields, positions[k][name])
                value = F.when(raw != "", raw.try_cast(sql_type))
                branches = F.when(kpi == k, value) if branches is None else branches.when(kpi == k, value)
        out.append(branches.cast(sql_type).alias(name))
    return out


def parse_kpi_lines(lines: DataFrame, keep_text: bool = False) -> DataFrame:
    """Typed rows of every KPI folder from a table of (path, line_no, line).

    Output: kpi, path, line_no and the eight typed KPI columns (columns of
    other folders null); with ``keep_text`` also the cleaned line text.
    """
    kept = kept_csv_lines(lines)
    cols = ["kpi", "path", "line_no", *_typed_fields(F.col("kpi"), F.col("line"))]
    if keep_text:
        cols.append("line")
    return kept.select(*cols)


def kpi_table(parsed: DataFrame, folder: str) -> DataFrame:
    """One typed KPI table out of the parsed lines."""
    return parsed.where(F.col("kpi") == folder).select(*KPI_SCHEMAS[folder].fieldNames())


def lines_from_folders(spark: SparkSession, gold_path: str) -> DataFrame:
    """Lines (path, line_no, line) of the exported CSV files under ``gold_path``.

    Each file is read whole as one value and split into numbered lines;
    Gold CSV files are small aggregates. Hidden and marker files are skipped
    by the reader itself, other non-CSV files by the glob.
    """
    files = (
        spark.read.option("wholetext", True)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.csv")
        .text(gold_path)
        .select(F.col("_metadata.file_path").alias("_full"), "value")
    )
    base = gold_path.rstrip("/").split("/")[-1]
    rel = F.concat(F.lit(base + "/"), F.regexp_extract(F.col("_full"), r".*/([^/]+/[^/]+)$", 1))
    exploded = files.select(rel.alias("path"), F.posexplode(F.split(F.col("value"), "\n")).alias("_pos", "line"))
    numbered = exploded.select("path", (F.col("_pos") + 1).cast("long").alias("line_no"), "line")
    # A file ending in a newline yields one empty last piece, which is not a line.
    return numbered.where(F.col("line") != "")


def gold_gate(parsed: DataFrame) -> DataFrame:
    """Data rows per KPI folder and whether all three hold data."""
    counts = parsed.agg(
        F.count_if(F.col("kpi") == FINANCE_KPI).alias("finance_rows"),
        F.count_if(F.col("kpi") == OPERATIONS_KPI).alias("operations_rows"),
        F.count_if(F.col("kpi") == DEMAND_KPI).alias("demand_rows"),
    )
    ready = (F.col("finance_rows") > 0) & (F.col("operations_rows") > 0) & (F.col("demand_rows") > 0)
    return counts.withColumn("ready", ready)


def repeated_header_cleanup(lines: DataFrame) -> DataFrame:
    """Per folder, concatenate its CSV files in (path, line_no) order, drop the header wherever it repeats.

    The first non-empty line of a folder is its header; it and every later
    line equal to it are dropped, duplicate data lines stay. Output: kpi,
    position (1-based among the kept lines, in concatenated order), line.
    """
    parts = F.split(F.col("path"), "/")
    text = F.regexp_replace(F.col("line"), "\r$", "")
    csv_lines = (
        lines.select(
            F.element_at(parts, -2).alias("kpi"),
            F.element_at(parts, -1).alias("_file"),
            "path",
            "line_no",
            text.alias("line"),
        )
        .where(_is_csv_part(F.col("_file")) & (F.col("line") != ""))
        .drop("_file")
    )
    first = csv_lines.groupBy("kpi").agg(F.min_by("line", F.struct("path", "line_no")).alias("_header"))
    data = csv_lines.join(first, "kpi").where(F.col("line") != F.col("_header")).drop("_header")
    numbered = number_rows(data, [F.asc("path"), F.asc("line_no")], "position", group_by=["kpi"])
    return numbered.select("kpi", "position", "line")


def gold_preview(parsed_with_text: DataFrame, n: int = 5) -> DataFrame:
    """First ``n`` data lines of each KPI table in export order, as stored text.

    Ties keep file order (path, line_no). The window group limit keeps at
    most n rows per folder in each task before the window's shuffle.
    """
    kpi = F.col("kpi")
    first_key = F.when(kpi == FINANCE_KPI, F.col(HOUR).cast("double")).when(kpi == OPERATIONS_KPI, F.col(PASSENGERS))
    demand_trips = F.when(kpi == DEMAND_KPI, F.col(TRIPS))
    demand_zone = F.when(kpi == DEMAND_KPI, F.col(ZONE))
    order = Window.partitionBy("kpi").orderBy(
        first_key.asc_nulls_last(),
        demand_trips.desc_nulls_last(),
        demand_zone.asc_nulls_last(),
        F.asc("path"),
        F.asc("line_no"),
    )
    ranked = parsed_with_text.withColumn("position", F.row_number().over(order).cast("long"))
    return ranked.where(F.col("position") <= n).select("kpi", "position", "line")


# Reference SQL (DuckDB, over a view named kpi_csv_lines) for the line parsing.
_CSV_LINES_SQL = (
    "SELECT split_part(path, '/', 2) AS kpi, path, line_no, regexp_replace(line, '\\r$', '') AS line "
    "FROM kpi_csv_lines WHERE parse_filename(path) LIKE '%.csv' AND NOT starts_with(parse_filename(path), '.') "
    "AND NOT starts_with(parse_filename(path), '_')"
)


def _field_sql(name: str, sql_type: str) -> str:
    cases = []
    for k in KPI_FOLDERS:
        names = KPI_SCHEMAS[k].fieldNames()
        if name in names:
            raw = f"split_part(line, ',', {names.index(name) + 1})"
            cases.append(f"WHEN kpi = '{k}' THEN TRY_CAST(NULLIF({raw}, '') AS {sql_type.upper()})")
    return f"CASE {' '.join(cases)} END AS {name}"


GOLD_CSV_MULTIPART_SQL = (
    "SELECT kpi, path, line_no, "
    + ", ".join(_field_sql(n, t) for n, t in PARSED_FIELDS)
    + f" FROM ({_CSV_LINES_SQL}) WHERE kpi IN ({', '.join(repr(k) for k in KPI_FOLDERS)}) AND line <> '' AND "
    + "line <> CASE kpi "
    + " ".join(f"WHEN '{k}' THEN '{h}'" for k, h in HEADERS.items())
    + " END"
)

GOLD_GATE_SQL = (
    f"SELECT count(*) FILTER (WHERE kpi = '{FINANCE_KPI}') AS finance_rows, "
    f"count(*) FILTER (WHERE kpi = '{OPERATIONS_KPI}') AS operations_rows, "
    f"count(*) FILTER (WHERE kpi = '{DEMAND_KPI}') AS demand_rows, "
    "finance_rows > 0 AND operations_rows > 0 AND demand_rows > 0 AS ready "
    f"FROM ({GOLD_CSV_MULTIPART_SQL})"
)

CSV_REPEATED_HEADERS_SQL = (
    f"WITH l AS (SELECT * FROM ({_CSV_LINES_SQL}) WHERE line <> ''), "
    "h AS (SELECT kpi, arg_min(line, (path, line_no)) AS header FROM l GROUP BY kpi) "
    "SELECT l.kpi, row_number() OVER (PARTITION BY l.kpi ORDER BY path, line_no) AS position, line "
    "FROM l JOIN h ON l.kpi = h.kpi WHERE line <> header"
)

GOLD_PREVIEW_SQL = (
    "SELECT kpi, position, line FROM (SELECT kpi, line, row_number() OVER (PARTITION BY kpi ORDER BY "
    f"CASE WHEN kpi = '{FINANCE_KPI}' THEN CAST({HOUR} AS DOUBLE) WHEN kpi = '{OPERATIONS_KPI}' THEN {PASSENGERS} END "
    f"ASC NULLS LAST, CASE WHEN kpi = '{DEMAND_KPI}' THEN {TRIPS} END DESC NULLS LAST, "
    f"CASE WHEN kpi = '{DEMAND_KPI}' THEN {ZONE} END ASC NULLS LAST, path, line_no) AS position FROM ("
    + GOLD_CSV_MULTIPART_SQL.replace("SELECT kpi, path, line_no, ", "SELECT kpi, path, line_no, line, ", 1)
    + ")) WHERE position <= 5"
)
