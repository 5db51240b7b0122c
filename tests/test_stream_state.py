"""Test that a Python worker holds a bounded number of per-person states at any micro-batch size."""

import gc

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from stepledger.session import clone_session_with_defaults
from stepledger.sources.feeds import read_parquet_stream
from stepledger.streaming.folds import aggregate_with_person_state
from stepledger.streaming.jobs import StreamSink


def test_person_states_without_output_do_not_accumulate_in_memory(spark, tmp_path):
    def count_live_dataframes(_, new_state):
        ids = new_state["id"][new_state["id"] % 1000 == 0]
        df_counts = [
            sum(type(obj) is pd.DataFrame for obj in gc.get_objects()) for _ in ids
        ]
        return {"id": ids, "held": np.array(df_counts, np.int64)}

    single_partition_session = clone_session_with_defaults(spark, {})
    single_partition_session.conf.set("spark.sql.shuffle.partitions", "1")
    spark.range(6001).write.parquet(source_dir := str(tmp_path / "feed"))
    stream_df = read_parquet_stream(single_partition_session, source_dir, "id bigint")
    samples_df = aggregate_with_person_state(
        stream_df, lambda rows: rows, count_live_dataframes, "id bigint, held bigint"
    )
    result_df = (
        StreamSink(str(tmp_path / "job")).upsert(samples_df, "probes", ["id"]).finish()
    )
    sample_count, max_live_dataframes = result_df.agg(count("*"), F.max("held")).first()
    assert sample_count == 7 and max_live_dataframes < 5000
