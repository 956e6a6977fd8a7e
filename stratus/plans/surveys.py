"""Jobs that look for faults no fixed limit shows, and one that tidies the raw table up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.functions.columns import nan_to_null
from stratus.operators import breaks, decode, neighbours, staging
from stratus.plans.common import landed_answers
from stratus.schemas import RAW_COLUMNS, RAW_SCHEMA
from stratus.session import new_run_dir, use_utc
from stratus.sinks.tables import VersionedTable
from stratus.sources import tables

# Reference SQL (DuckDB) for the jobs below.
NEIGHBOUR_OUTLIERS_SQL = """
WITH staged AS (
  SELECT location_id, date, temperature_2m FROM observations
  WHERE temperature_2m BETWEEN -50 AND 50 AND NOT isnan(temperature_2m) AND date >= TIMESTAMPTZ '2015-01-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY location_id, date ORDER BY ingest_seq DESC) = 1
), places AS (
  SELECT location_id, radians(latitude) AS lat, radians(longitude) AS lon FROM locations
  WHERE location_id IN (SELECT location_id FROM staged)
), pairs AS (
  SELECT a.location_id, b.location_id AS neighbour_id,
         6371 * acos(least(1, sin(a.lat) * sin(b.lat) + cos(a.lat) * cos(b.lat) * cos(a.lon - b.lon))) AS km
  FROM places a JOIN places b ON a.location_id <> b.location_id
), nearest AS (
  SELECT * FROM pairs WHERE km <= 1000
  QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY km, neighbour_id) <= 5
), around AS (
  SELECT n.location_id, s.date, median(s.temperature_2m) AS neighbour_median
  FROM nearest n JOIN staged s ON s.location_id = n.neighbour_id GROUP BY ALL HAVING count(*) >= 3
), compared AS (
  SELECT s.*, neighbour_median, temperature_2m - neighbour_median AS difference FROM staged s JOIN around USING (location_id, date)
), usual AS (SELECT location_id, median(difference) AS usual FROM compared GROUP BY location_id)
SELECT location_id, date, temperature_2m, neighbour_median, round(difference - usual, 3) AS departure
FROM compared JOIN usual USING (location_id) WHERE abs(round(difference - usual, 3)) > 15
"""

DISTINCT_LOADS_SQL = """
SELECT * FROM observations QUALIFY row_number() OVER (PARTITION BY location_id, ingest_seq, date) = 1
"""


def neighbour_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Hours whose temperature disagrees with the places around."""
    use_utc(spark)
    hours = staging.dedup_observations(tables.observations(spark, folder))
    return neighbours.neighbour_outliers(hours, tables.locations(spark, folder))


def series_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches between lasting jumps of each place's temperature, such as a new station causes."""
    use_utc(spark)
    return breaks.series_breaks(staging.stg_weather_data(tables.observations(spark, folder)))


def compact_raw_table(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Rewrite the raw table without repeated rows, each place's hours together, in few files.

    Every load of an hour stays. Readers of the versioned table switch when all is written.
    """
    # Ranges of place and hour also keep copies together, so one shuffle does for both.
    near = tables.observations(spark, folder).repartitionByRange("location_id", "date")
    # The sort that lays the rows down also brings copies together, so no table of all keys is held.
    copies = Window.partitionBy("location_id", "date", "ingest_seq").orderBy("ingest_seq")
    tidy = near.withColumn("_copy", F.row_number().over(copies)).filter("_copy = 1").sortWithinPartitions("location_id", "date", "ingest_seq")
    table = VersionedTable(spark, f"{warehouse or new_run_dir(spark, 'compact')}/observations")
    table.write(tidy.select(*RAW_COLUMNS))
    return table.read(RAW_SCHEMA)


def answer_agreement(spark: SparkSession, folder: str, answers: str | None = None) -> DataFrame:
    """Hours and temperatures of requests answered both as JSON and as a positional block.

    Given the path of stored ``answers``, these are read instead of the text.
    """
    use_utc(spark)
    requests = tables.fetch_requests(spark, folder)
    blocks = decode.check_blocks(tables.positional_blocks(spark, folder), requests)
    blocks = decode.latest_valid_block(blocks)
    both = blocks.select("request_id").distinct()
    landed = landed_answers(spark, folder, answers).join(both, "request_id", "left_semi")
    triaged = decode.triage(decode.with_requests(landed, requests, ["hourly", "timezone"]))
    usable = decode.accepted_arrays(triaged, ["request_id", "response_id", "landed_at"], measures=["temperature_2m"])
    newest = Window.partitionBy("request_id").orderBy(F.desc("landed_at"), F.desc("response_id"))
    usable = usable.withColumn("_rank", F.row_number().over(newest)).filter("_rank = 1")
    json = decode.explode_arrays(usable, ["request_id"], ["temperature_2m"]).groupBy("request_id", "date")
    json = json.agg(F.max_by(F.struct("temperature_2m"), "hour_index").alias("json"))
    block = decode.explode_blocks(blocks, ["request_id"], ["temperature_2m"])
    block = block.select("request_id", "date", F.struct(nan_to_null("temperature_2m").alias("temperature_2m")).alias("block"))
    a, b = F.col("json.temperature_2m"), F.col("block.temperature_2m")
    shared = F.col("json").isNotNull() & F.col("block").isNotNull()
    differ = shared & F.coalesce(F.abs(a - b) > 0.01, a.isNotNull() | b.isNotNull())
    counts = json.join(block, ["request_id", "date"], "full").groupBy("request_id").agg(
        F.count("json").alias("json_hours"), F.count("block").alias("block_hours"), F.count_if(shared).alias("shared_hours"), F.count_if(differ).alias("differing_hours")
    )
    return usable.select("request_id").join(counts, "request_id", "left").na.fill(0)
