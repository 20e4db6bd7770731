"""Build the latest window of each stay, used to forecast for patients who are still in hospital."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    coalesce,
    collect_list,
    desc,
    flatten,
    lit,
    map_from_entries,
    map_values,
    size,
    sort_array,
    struct,
    transform,
    zip_with,
)

from staycast.functions.constants import constant_array
from staycast.functions.numbers import min_max_scale
from staycast.operators.fill import feature_vector
from staycast.operators.ordering import top_k_per_group
from staycast.operators.scaling import FeatureRanges
from staycast.schema import STAY_KEY


def recent_readings(deduplicated_readings: DataFrame, length: int) -> DataFrame:
    """Return the latest ``length`` deduplicated readings for each stay and item.

    Older readings cannot affect the stay's last ``length`` rows, whatever arrives later: either the retained
    readings cover all those rows, or one of them precedes the rows and is forward-filled into them.
    """
    return top_k_per_group(
        deduplicated_readings, [*STAY_KEY, "itemid"], [desc("charttime")], length
    ).drop("place")


def build_latest_windows(
    recent_df: DataFrame, ranges: FeatureRanges, length: int
) -> DataFrame:
    """Return each stay's last ``length`` rows as ``x``, spanning ``window_start`` to ``window_end``.

    Stays with fewer rows are dropped. Values are scaled and forward-filled within the stay; remaining nulls
    become 0. Collecting a stay into one row is safe because :func:`recent_readings` limits it to ``length``
    readings per feature.
    """
    history = collect_list(struct("charttime", "value_num")).alias("history")
    item_histories = recent_df.groupBy(*STAY_KEY, "itemid").agg(history)
    stays = item_histories.groupBy(*STAY_KEY).agg(
        map_from_entries(collect_list(struct("itemid", "history"))).alias("measured")
    )
    times = sort_array(array_distinct(flatten(map_values("measured"))["charttime"]))
    stays = stays.select(
        *STAY_KEY, times.alias("times"), feature_vector(ranges.items).alias("histories")
    )

    def get_features_as_of(time: Column) -> Column:
        def scale_latest_value(readings: Column, bounds: Column) -> Column:
            latest_reading = array_max(
                F.filter(readings, lambda reading: reading["charttime"] <= time)
            )
            return coalesce(
                min_max_scale(latest_reading["value_num"], bounds[0], bounds[1]),
                lit(0.0),
            )

        return zip_with(
            "histories",
            constant_array(ranges.bounds.values(), "array<double>"),
            scale_latest_value,
        )

    window_times = F.slice("times", -length, length)
    return stays.filter(size("times") >= length).select(
        *STAY_KEY,
        array_min(window_times).alias("window_start"),
        array_max(window_times).alias("window_end"),
        transform(window_times, get_features_as_of).alias("x"),
    )
