"""Import of a landing folder: JSON-lines order files and dated CSV deliveries.

Files are read as lines that know their place.  A large file is read in blocks
by many tasks; a line's number is its place in its block plus the lines of the
blocks before it, so how a file is cut changes nothing.
"""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.session import stored
from shoplake.sources.lake import read_layer, write_layer

# A quote inside a quoted value is doubled; outer white space belongs to the value.
CSV = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "multiLine": "true", "lineSep": "\n"}
# A line whose last value begins with a quote and does not end it.
OPEN = r'''\A(?:(?:"[^"]*+(?:""[^"]*+)*+"[^,]*+|[^",][^,]*+|),)*+"[^"]*+(?:""[^"]*+)*+\z'''
DELIVERIES = {"customers": ("customer_master", ("customer_id", "region", "segment")),
              "products": ("product_master", ("product_id", "category", "unit_cost"))}


def landed_lines(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """arrival, landing_date, source_file, line_no and line of every file under ``root``/``folder``.

    Only a line feed ends a line; blank lines count.  ``source_file`` is the path
    below ``root``, landing_date the date in its folder's name, and arrival
    counts lines by landing date, file and line.
    """
    root = root.rstrip("/")
    lines = stored(spark.read.text(f"{root}/{folder}", lineSep="\n", recursiveFileLookup=True).select(
        F.substring_index("_metadata.file_path", f"{urlparse(root).path}/", -1).alias("source_file"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("seq"),
        F.col("value").alias("line")), "landed-lines")
    blocks = lines.groupBy("source_file", "block").agg(F.min("seq").alias("first"), F.count("*").alias("lines"))
    blocks = blocks.withColumn("landing_date", F.regexp_extract("source_file", r"_date=(\d{4}-\d\d-\d\d)/", 1).try_cast("date"))
    # Windows over blocks, of which even a very large folder has few.
    of_file, of_all = Window.partitionBy("source_file").orderBy("block"), Window.orderBy("landing_date", "source_file", "block")
    blocks = blocks.select("source_file", "block", "landing_date",
                           (F.sum("lines").over(of_file) - F.col("lines") - F.col("first") + 1).alias("to_line_no"),
                           (F.sum("lines").over(of_all) - F.col("lines") - F.col("first") + 1).alias("to_arrival"))
    return lines.join(blocks, ["source_file", "block"]).select(
        (F.col("seq") + F.col("to_arrival")).alias("arrival"), "landing_date", "source_file",
        (F.col("seq") + F.col("to_line_no")).alias("line_no"), "line")


def _records(lines: DataFrame) -> DataFrame:
    """CSV lines with those joined that a quoted value spans; a record has the number of its first line.

    A quote that no later line closes spans nothing.  Each file is one task's
    work: deliveries are small.
    """
    # How a line leaves the quotes depends on whether it begins inside them.
    outside, inside = F.col("line").rlike(OPEN), F.concat(F.lit('"'), "line").rlike(OPEN)
    file = Window.partitionBy("source_file").orderBy("line_no")
    flips = F.sum((outside & ~inside).cast("int")).over(file)
    known = F.last(F.when(outside == inside, F.struct(outside.alias("open"), F.col("flips"))), ignorenulls=True).over(file)
    state = lines.withColumn("flips", flips).withColumn("known", known).withColumn("open", F.coalesce(
        F.col("known.open").cast("int") + F.col("flips") - F.col("known.flips"), F.col("flips")) % 2 != 0)
    # Read from the end, the next closed line is the last one seen: each line costs the same in a file of any length.
    from_end = Window.partitionBy("source_file").orderBy(F.desc("line_no"))
    closed = F.min(F.when(~F.col("open"), F.col("line_no"))).over(from_end)
    return (state.withColumn("last", F.coalesce(closed, "line_no")).groupBy("source_file", "landing_date", "last")
            .agg(F.min("line_no").alias("line_no"), F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("parts"))
            .select("source_file", "landing_date", "line_no", F.array_join("parts.line", "\n").alias("line")))


def deliveries(lines: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """The records of CSV files, given as lines, with ``columns`` found by each file's own header.

    A column that a file lacks is null.  Blank lines are no records.  A quoted
    value may hold line breaks.
    """
    lines = _records(lines).withColumn("line", F.regexp_replace("line", r"\r\z", ""))
    header = lines.where("line_no = 1")
    width = header.agg(F.max(F.regexp_count("line", F.lit(",")))).first()[0] or 0
    cells = lambda line: F.from_csv(line, ", ".join(f"c{i} string" for i in range(width + 1)), CSV)
    as_array = lambda row: F.array(*[row[f"c{i}"] for i in range(width + 1)])
    names = header.select("source_file", cells(F.col("line")).alias("row")).select("source_file", as_array(F.col("row")).alias("names"))
    rows = (lines.where("line_no > 1 and line <> ''").select("landing_date", "source_file", "line_no", cells(F.col("line")).alias("row"))
            .join(F.broadcast(names) if names.count() < 100_000 else names, "source_file"))
    # The position is 0 for a name that the header lacks, and there is no element before the first.
    found = [F.get(as_array(F.col("row")), (F.array_position("names", F.lit(c)) - 1).cast("int")).alias(c) for c in columns]
    return rows.select(*found, F.col("landing_date").alias("delivery_date"), (F.col("line_no") - 1).cast("int").alias("row_no"), "source_file")


def landed_files(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """source_file and landing_date of every file, also of those without a line."""
    root = root.rstrip("/")
    # A scan skips empty files, so the names come from the listing that Spark makes for it.
    names = spark.read.text(f"{root}/{folder}", recursiveFileLookup=True).inputFiles()
    found = spark.createDataFrame([(name,) for name in names], "path string")
    name = F.substring_index("path", f"{urlparse(root).path}/", -1)
    return found.select(name.alias("source_file"), F.regexp_extract("path", r"_date=(\d{4}-\d\d-\d\d)/", 1).try_cast("date").alias("landing_date"))


def _control(files: DataFrame, table: DataFrame, values: tuple[str, ...]) -> DataFrame:
    size = lambda c: F.coalesce(F.length(F.replace(c, F.lit("\n"), F.lit(""))), F.lit(0))
    found = table.groupBy("source_file").agg(
        F.count("*").alias("records"),
        F.sum(sum((F.when(size(c) == 0, 1).otherwise(0) for c in values), F.lit(0))).alias("empty_values"),
        F.sum(sum((size(c) for c in values), F.lit(0))).alias("characters"))
    zero = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return files.join(found, "source_file", "left").select("source_file", "landing_date", *map(zero, ("records", "empty_values", "characters")))


def import_landing(spark: SparkSession, root: str, bronze: str) -> DataFrame:
    """Write the Bronze tables under ``bronze``; return a control row for each file.

    Reads ``landing/orders``, ``landing/customers`` and ``landing/products`` under
    ``root``.  The tables are what the loads read: ``order_event_lines``,
    ``customer_master`` and ``product_master``.
    """
    write_layer(landed_lines(spark, root, "landing/orders"), f"{bronze}/order_event_lines.parquet")
    control = _control(landed_files(spark, root, "landing/orders"), read_layer(spark, f"{bronze}/order_event_lines.parquet"), ("line",))
    for folder, (table, columns) in DELIVERIES.items():
        write_layer(deliveries(landed_lines(spark, root, f"landing/{folder}"), columns), f"{bronze}/{table}.parquet")
        control = control.unionByName(_control(landed_files(spark, root, f"landing/{folder}"), read_layer(spark, f"{bronze}/{table}.parquet"), columns))
    return control
