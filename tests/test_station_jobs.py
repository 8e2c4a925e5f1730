"""Station and calibration jobs against their reference SQL."""

import pytest
from fleetcast.plans import stations as S
from fleetcast.sources.station_feed import type_feed
from fleetcast.sources.tables import load


def test_a_cleaned_feed_has_no_more_repeats(spark, root, tmp_path):
    found = S.station_gap_fill(spark, f"{root}/sf0.01", path=str(tmp_path / "feed"))
    feed, cleaned = load(spark, f"{root}/sf0.01", "station_feed"), S.cleaned_feed(spark, str(tmp_path / "feed")).read().drop("day")
    assert found.count() > 0 and S.repeated_observations(type_feed(cleaned), 24).count() == 0
    assert cleaned.exceptAll(feed).count() == 0
    keys = ["station_id", "obs_ts"]
    gone = type_feed(feed.exceptAll(cleaned)).join(found, keys, "left")
    assert gone.where("polls IS NULL").count() == 0
    assert gone.count() >= found.count() and type_feed(cleaned).join(found, keys, "left_semi").select(*keys).distinct().count() == found.count()
