import os
import tempfile

from pyspark.sql.types import LongType, StringType, StructField, StructType

from shoal.streaming.report_files import ingest_report_files

SCHEMA = StructType([StructField("country_region", StringType()), StructField("confirmed", LongType())])


def _write(folder, name, lines):
    with open(os.path.join(folder, name), "w") as f:
        f.write("country_region,confirmed\n" + "".join(line + "\n" for line in lines))


def test_arriving_files_load_once(spark):
    base = tempfile.mkdtemp(prefix="shoal-stream-")
    src, out, ckpt = (os.path.join(base, p) for p in ("in", "out", "ckpt"))
    os.makedirs(src)
    # Made-up report files: two in winter 2020, one dated outside every season.
    _write(src, "01-22-2020.csv", ["Peru,1", "Chile,2"])
    _write(src, "02-01-2020.csv", ["Peru,3"])
    _write(src, "05-01-2021.csv", ["Peru,9"])
    ingest_report_files(spark, src, out, ckpt, SCHEMA)
    first = spark.read.parquet(out)
    assert first.count() == 3 and {r[0] for r in first.select("period").distinct().collect()} == {"winter2020"}
    ingest_report_files(spark, src, out, ckpt, SCHEMA)
    assert spark.read.parquet(out).count() == 3
    _write(src, "06-15-2020.csv", ["Chile,5", '"Bonaire, Sint Eustatius and Saba",7'])
    ingest_report_files(spark, src, out, ckpt, SCHEMA)
    again = spark.read.parquet(out)
    assert again.count() == 5
    assert sorted(r[0] for r in again.select("source_file").distinct().collect()) == [
        "01-22-2020.csv", "02-01-2020.csv", "06-15-2020.csv"]
    rejected = spark.read.parquet(f"{out}-rejects").collect()
    assert [(r["source_file"], r["confirmed"]) for r in rejected] == [("05-01-2021.csv", 9)]
