"""Test counting an upload's monitoring rows without collecting every reading's channels."""

from sunsift.operators import monitoring
from sunsift.queries.streams import stream_drop_folder
from sunsift.schemas import STAGING
from tests.support import make_dataframe, make_reading, collect_sorted_rows


def test_counts_each_non_null_channel_once_per_group(spark):
    rows = [
        make_reading(upload_id=1, currents=[5, None, 0]),
        make_reading(upload_id=1, currents=[5, None, 0]),
        make_reading(upload_id=1, currents=[None, 4], voltages=[600]),
        make_reading(upload_id=2, currents=[1] * 6, voltages=[600] * 6),
        make_reading(upload_id=3),
        make_reading(upload_id=4, currents=[5], hw_id=None),
    ]
    counts_df = monitoring.count_strings(make_dataframe(spark, STAGING, rows))
    assert collect_sorted_rows(counts_df, "upload_id", "strings") == [(1, 4), (2, 12)]
