"""Jobs compared with DuckDB SQL that states what they return, on the sf0.01 tables and the dirty copy."""

import duckdb
import pytest

from beatline.plans import offsets, recordings, signals
from tests.compare import assert_same_rows

TABLES = ["signal_log", "ecg_samples", "ecg_annotations", "recordings", "log_cursors"]

CASES = {
    "log_range_scan": (offsets.log_range_scan, offsets.LOG_RANGE_SCAN_SQL),
    "next_offsets": (offsets.next_offsets, offsets.NEXT_OFFSETS_SQL),
    "offsets_for_time": (offsets.offsets_for_time, offsets.OFFSETS_FOR_TIME_SQL),
    "offset_gaps": (offsets.offset_gaps, offsets.OFFSET_GAPS_SQL),
    "resume_unread": (offsets.resume_unread, offsets.RESUME_UNREAD_SQL),
    "current_cursors": (offsets.current_cursors, offsets.CURRENT_CURSORS_SQL),
    "consumer_lag": (offsets.consumer_lag, offsets.CONSUMER_LAG_SQL),
    "lead_select": (recordings.lead_select, recordings.LEAD_SELECT_SQL),
    "segment_count": (recordings.segment_count, recordings.SEGMENT_COUNT_SQL),
    "segment_rejects": (recordings.segment_rejects, recordings.SEGMENT_REJECTS_SQL),
    "annotation_summary": (recordings.annotation_summary, recordings.ANNOTATION_SUMMARY_SQL),
    "record_summary": (recordings.record_summary, recordings.RECORD_SUMMARY_SQL),
    "holter_report": (recordings.holter_report, recordings.HOLTER_REPORT_SQL),
    "teager_window": (recordings.teager_window, recordings.TEAGER_WINDOW_SQL),
    "signal_stats_grouped": (recordings.signal_stats_grouped, recordings.SIGNAL_STATS_GROUPED_SQL),
    "replay_duplicates": (signals.replay_duplicates, signals.REPLAY_DUPLICATES_SQL),
}


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("sub", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_dir, sub, name):
    folder = f"{data_dir}/{sub}"
    job, sql = CASES[name]
    got = job(spark, folder)
    cols = got.columns
    con = duck(folder)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    expected = [dict(zip(names, row)) for row in cur.fetchall()]
    assert_same_rows([r.asDict() for r in got.collect()], expected, cols)
