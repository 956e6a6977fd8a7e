"""The JSON and positional decoders agree on the same series."""

from pyspark.sql import functions as F

from stratus.operators import decode
from stratus.schemas import MEASURES
from tests.oracle import _norm, _same, _sort_key


def test_json_and_positional_decoders_agree(spark, odd):
    blocks = spark.read.parquet(f"{odd}/positional_blocks.parquet")
    requests = spark.read.parquet(f"{odd}/fetch_requests.parquet")
    positional = decode.decode_positional(blocks, requests).select("block_id", "hour_index", "date", *MEASURES)

    # Re-encode each decodable block as a landed JSON envelope in UTC local time.
    checked = decode.check_blocks(blocks, requests).filter(F.col("problem").isNull())
    steps = F.sequence(F.lit(0), F.greatest(F.col("_steps") - 1, F.lit(0)))
    times = F.when(
        F.col("_steps") > 0,
        F.transform(
            steps,
            lambda i: F.date_format(
                F.timestamp_seconds(F.col("time_start") + i.cast("long") * F.col("interval_seconds")), "yyyy-MM-dd'T'HH:mm"
            ),
        ),
    ).otherwise(F.array().cast("array<string>"))
    arrays = F.transform("variables", lambda a: F.transform(a, lambda x: F.nanvl(x, F.lit(None).cast("double"))))
    variables_json = F.regexp_replace(F.to_json(F.map_from_arrays("hourly", arrays)), r"^\{|\}$", "")
    body = F.concat(F.lit('{"hourly": {"time": '), F.to_json(times), F.lit(", "), variables_json, F.lit("}}"))
    envelope = F.to_json(F.struct(F.lit(200).alias("status"), body.alias("body")))
    landed = checked.select(F.col("block_id").alias("response_id"), F.col("block_id").alias("request_id"), envelope.alias("payload"))
    json_requests = checked.select(F.col("block_id").alias("request_id"), "hourly", F.lit("UTC").alias("timezone"))
    from_json = decode.decode_json_hourly(landed, json_requests)

    a = sorted((tuple(_norm(v) for v in r) for r in positional.collect()), key=_sort_key)
    b = sorted((tuple(_norm(v) for v in r) for r in from_json.collect()), key=_sort_key)
    assert len(a) == len(b) > 0
    for x, y in zip(a, b):
        assert all(_same(p, q) for p, q in zip(x, y)), (x, y)
