"""Reader of bulk-upload CSV files, each with a header of its own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talentrank.session import cut_lineage, stored
from talentrank.sources.tables import INTAKE_ROWS

# Columns that a file may name; what else it names is left out.
UPLOAD_COLUMNS = tuple(f.name for f in INTAKE_ROWS if f.name not in ("upload_id", "row_no", "uploaded_at"))
BYTE_ORDER_MARK = "\ufeff"


def read_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """All uploads below `folder` as intake rows, with `headers`: the columns that the row's own file names.

    Every upload is one CSV file in a folder `upload_id=<number>`.  Cells are read by position and get their names from
    the first record of their file, so files with any columns in any order are read together, in two passes over them
    all.  Header names are compared without case and surrounding blanks; of a repeated name the first column counts.
    An empty cell is null, and blanks around a value stay.  Rows are numbered from 1 in the order of the file.  Quoted
    cells may span lines, so one task reads a file; a file without records has no rows.
    """
    lines = spark.read.text(folder)
    first = lines.withColumn("at", F.monotonically_increasing_id()).groupBy("upload_id", "_metadata.file_path").agg(
        F.min_by("value", "at").alias("line"))
    # A first line has at most as many cells as commas and one more.
    width = first.agg(F.max(F.regexp_count("line", F.lit(",")))).first()[0] or 0
    cells = [f"c{i}" for i in range(width + 1)]
    schema = T.StructType([*(T.StructField(c, T.StringType()) for c in cells), T.StructField("upload_id", T.LongType())])
    # Stored with their numbers, since another scan may deal the files to other tasks and number them anew.
    records = stored(spark.read.schema(schema).csv(folder, multiLine=True, escape='"').select(
        "upload_id", F.array(*cells).alias("cells"), F.monotonically_increasing_id().alias("at")), "upload-records")
    name = lambda cell: F.lower(F.trim(F.replace(cell, F.lit(BYTE_ORDER_MARK))))
    # Stored, so that the join below can split a file with very many rows.
    files = cut_lineage(records.groupBy("upload_id").agg(F.min("at").alias("first"), F.transform(F.min_by("cells", "at"), name).alias("headers")))
    rows = records.join(files, "upload_id").where("at > first")
    cell = lambda column: F.get("cells", F.array_position("headers", column).cast("int") - 1)
    return rows.select("upload_id", (F.col("at") - F.col("first")).cast("int").alias("row_no"), F.lit(None).cast("timestamp").alias("uploaded_at"),
                       *[cell(c).alias(c) for c in UPLOAD_COLUMNS], F.array_compact("headers").alias("headers"))
