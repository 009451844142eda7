"""Tests for forecasts and ML models, evaluated on held-out data."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from pacekeeper.functions.campaigns import SEVEN_DAY_MONITOR, TEN_HOUR_MONITOR
from pacekeeper.functions.dates import Period, date_to_datekey
from pacekeeper.plans import audiences, audits, delivery, forecasts, reports
from tests.support import (
    AGE,
    assert_same_rows,
    forecast,
    make_hit,
    metered,
    collect_sorted_tuples,
    sql,
    collect_tuples,
    warehouse,
)


@pytest.fixture(scope="module")
def past_only(sample_tables):
    """Return the sample tables with hits and snapshots limited to before the report date."""
    return sample_tables.with_tables(
        campaign_hits=sample_tables.campaign_hits.filter("datekey <= 20240214"),
        monitor_history=sample_tables.monitor_history.filter(
            "snapshot_date <= '2024-02-14'"
        ),
    )


def make_constant_daily_hits(campaign, sessions_per_day, period, **overrides):
    """Build hits for a fixed number of new sessions at 10:00 on each day of the period."""
    rows = []
    for day in period.days():
        hit_ts = datetime(day.year, day.month, day.day, 10)
        for i in range(sessions_per_day):
            datekey = date_to_datekey(day)
            timestamps = {"hit_ts": hit_ts, "loaded_ts": hit_ts}
            rows.append(
                make_hit(
                    campaign,
                    datekey * 100 + sessions_per_day * 10 + i,
                    datekey,
                    **timestamps,
                    **overrides,
                )
            )
    return rows


def test_month_end_forecast_is_comparable_to_linear_baseline_without_leakage(
    spark, sample, past_only
):
    result = forecasts.month_end_forecast(spark, sample)
    _, mtd_sessions, predicted, actual = map(
        np.array, zip(*collect_tuples(result), strict=True)
    )
    assert (predicted >= mtd_sessions).all()
    assert (
        np.abs(predicted - actual).sum()
        <= 1.05 * np.abs(mtd_sessions * 29 / 14 - actual).sum()
    )
    past_only_df = forecasts.month_end_forecast(spark, past_only)
    assert_same_rows(
        past_only_df.drop("actual_sessions"), result.drop("actual_sessions")
    )


def test_risk_ranks_underdelivering_campaigns_higher_without_leakage(
    spark, sample, past_only
):
    result = forecasts.underdelivery_risk(spark, sample)
    _, _, risk, missed = map(np.array, zip(*collect_tuples(result), strict=True))
    assert ((0 <= risk) & (risk <= 1)).all()
    assert np.greater.outer(risk[missed], risk[~missed]).mean() > 0.85
    past_only_df = forecasts.underdelivery_risk(spark, past_only)
    assert dict(
        collect_tuples(past_only_df.select("campaign", "risk"))
    ) == pytest.approx(dict(collect_tuples(result.select("campaign", "risk"))))


@pytest.mark.parametrize("since", [date(2024, 2, 1), date(2024, 1, 1)])
def test_forecasts_handle_little_or_no_history(spark, since):
    snapshots = [
        {
            "snapshot_id": snapshot_id,
            "snapshot_date": date(2024, 2, 5),
            "campaign": name,
        }
        for snapshot_id, name in enumerate(["steady", "silent"])
    ]
    tables = warehouse(
        spark,
        campaign_hits=make_constant_daily_hits(
            "steady", 2, Period(since, date(2024, 2, 29))
        ),
        monitor_history=[row | {"delivery_target": 40} for row in snapshots],
    )
    forecast_df = forecasts.month_end_forecast(spark, tables)
    assert collect_tuples(forecast_df) == [("steady", 28, pytest.approx(58), 58)]
    risks = dict(
        collect_tuples(
            forecasts.underdelivery_risk(spark, tables).select("campaign", "risk")
        )
    )
    assert risks["steady"] < 0.5 < risks["silent"]


def test_forecast_trains_on_two_year_old_history_but_ignores_placeholder_dates(spark):
    def predict_sessions(*history_periods):
        hits = make_constant_daily_hits("A", 2, Period.month_to_date(date(2024, 2, 15)))
        hits += [
            row
            for period in history_periods
            for row in make_constant_daily_hits("A", 2, period)
        ]
        result = forecasts.month_end_forecast(
            spark, warehouse(spark, campaign_hits=hits)
        )
        return result.first()["predicted_sessions"]

    assert predict_sessions(
        Period(date(1900, 1, 1), date(1900, 1, 1))
    ) == pytest.approx(58)
    assert predict_sessions(Period.month_to_date(date(2022, 2, 15))) == pytest.approx(
        28
    )


def test_daypart_clusters_closely_fit_hourly_profiles(spark, sample):
    start_hours_query = """
        SELECT campaign, hour(min(hit_ts)) FROM campaign_hits
        WHERE campaign NOT NULL AND session_key NOT NULL AND hit_ts NOT NULL
        GROUP BY campaign, session_key"""
    hourly_counts = defaultdict(lambda: np.zeros(24))
    for campaign, hour in collect_tuples(sql(sample, start_hours_query)):
        hourly_counts[campaign][hour] += 1
    rows = collect_sorted_tuples(audiences.daypart_clusters(spark, sample))
    assert [row[:3] for row in rows] == sorted(
        (name, counts.sum(), counts.argmax())
        for name, counts in hourly_counts.items()
        if counts.sum() >= 30
    )

    profiles = np.array([hourly_counts[row[0]] / row[1] for row in rows])
    labels = np.array([row[3] for row in rows])
    centroids = np.array(
        [profiles[labels == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99
    assert (
        distances.min(axis=1).sum()
        <= 0.5 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )


def test_campaigns_with_identical_profiles_form_one_cluster(spark):
    january = Period.month_of(date(2024, 1, 1))
    hits = make_constant_daily_hits("A", 1, january) + make_constant_daily_hits(
        "B", 2, january
    )
    clusters_df = audiences.daypart_clusters(
        spark, warehouse(spark, campaign_hits=hits)
    )
    assert collect_sorted_tuples(clusters_df) == [("A", 31, 10, 0), ("B", 62, 10, 0)]


def reached(source, start_datekey, end_datekey):
    query = f"""
        SELECT campaign, list(DISTINCT member_id) FROM campaign_hits
        WHERE campaign NOT NULL AND member_id NOT NULL AND datekey BETWEEN {start_datekey} AND {end_datekey}
        GROUP BY campaign"""
    return {
        campaign: set(members)
        for campaign, members in collect_tuples(sql(source, query))
    }


def test_audience_expansion_beats_popularity_baseline_without_leakage(
    spark, sample, past_only
):
    train = reached(sample, 20231101, 20240214)
    holdout = reached(sample, 20240215, 20240331)
    result = audiences.audience_expansion(spark, sample).toArrow()
    suggested = defaultdict(list)
    for campaign, _, member, _ in collect_tuples(result):
        suggested[campaign].append(member)
    assert suggested.keys() == {
        name for name, members in train.items() if len(members) >= 20
    }
    assert all(len(set(suggested[name]) - train[name]) == 10 for name in suggested)

    popular_members = Counter(
        member for members in train.values() for member in members
    ).most_common()
    baseline = {
        name: [m for m, _ in popular_members if m not in train[name]][:10]
        for name in suggested
    }

    def count_true_positives(suggestions):
        return sum(
            len(holdout.get(name, set()).intersection(suggestions[name]))
            for name in suggestions
        )

    assert count_true_positives(suggested) >= 5 * count_true_positives(baseline)
    assert_same_rows(audiences.audience_expansion(spark, past_only), result)


def test_audience_expansion_falls_back_to_unreached_members_without_similar_campaigns(
    spark,
):
    members = {"nearly all": range(97), "alone": range(97, 100), "some": range(20)}
    hits = [
        make_hit(name, 1, 20240201, member_id=member_id)
        for name in members
        for member_id in members[name]
    ]
    rows = collect_sorted_tuples(
        audiences.audience_expansion(spark, warehouse(spark, campaign_hits=hits))
    )
    assert [row[:2] for row in rows] == [
        *(("nearly all", rank) for rank in range(1, 4)),
        *(("some", rank) for rank in range(1, 11)),
    ]
    assert {row[2] for row in rows[:3]} == {97, 98, 99}
    assert [row[3] for row in rows[3:]] == sorted(
        (row[3] for row in rows[3:]), reverse=True
    )


def test_audience_expansion_shuffle_stays_linear_with_skewed_member_key(spark):
    pairs_df = spark.range(30_000).selectExpr(
        "string(id div 30) as campaign",
        "if(id % 30 = 0, -1, id % 9000) as member_id",
        "20240201 as datekey",
    )
    hits_df = warehouse(spark).campaign_hits.unionByName(
        pairs_df, allowMissingColumns=True
    )
    tables = warehouse(spark).with_tables(campaign_hits=hits_df)
    with metered(spark) as metrics:
        assert audiences.audience_expansion(spark, tables).count() == 10_000
    assert metrics.shuffled_rows < 25 * 30_000


def test_category_suggestions_are_accurate_and_ignore_own_label(spark, sample_tables):
    rows = collect_sorted_tuples(audits.category_suggestions(spark, sample_tables))
    labelled_rows = [row for row in rows if row[1] is not None]
    assert sum(row[1] == row[2] for row in labelled_rows) > 0.7 * len(labelled_rows)
    assert {row[2] for row in rows} <= {row[1] for row in labelled_rows}

    campaign, _, suggestion = next(row for row in labelled_rows if row[1] == row[2])
    category = F.when(F.col("campaign") == campaign, "new").otherwise(
        F.col("condition_category")
    )
    relabelled_df = sample_tables.monitor_output.withColumn(
        "condition_category", category
    )
    rerun_df = audits.category_suggestions(
        spark, sample_tables.with_tables(monitor_output=relabelled_df)
    )
    assert (campaign, "new", suggestion) in collect_tuples(rerun_df)


@pytest.mark.parametrize(
    "known, suggested",
    [
        (["Pain", None], [None, "Pain"]),
        (["Pain", "Sleep", None], ["Sleep", "Pain", "Pain"]),
    ],
)
def test_category_suggestion_always_comes_from_another_campaign(
    spark, known, suggested
):
    rows = [
        forecast(str(i), condition_category=category)
        for i, category in enumerate(known)
    ]
    result = audits.category_suggestions(spark, warehouse(spark, monitor_output=rows))
    assert [row[2] for row in collect_sorted_tuples(result)] == suggested


def test_rebuilt_monitors_project_from_recent_delivery_rate(spark):
    six_weeks = Period.weeks_before(date(2024, 2, 15), 6)
    until_monday = Period(six_weeks.first, six_weeks.last - timedelta(days=2))
    change = {"change_id": 1, "campaign": "steady", "changed_ts": datetime(2024, 2, 1)}
    snapshot = {
        "snapshot_id": 1,
        "snapshot_date": date(2024, 2, 12),
        "campaign": "steady",
    }
    tables = warehouse(
        spark,
        campaign_hits=make_constant_daily_hits("steady", 8, six_weeks)
        + make_constant_daily_hits("stalled", 8, until_monday),
        monitor_output=[
            forecast(n, delivery_target=232) for n in ("steady", "stalled", "silent")
        ],
        monitor_history=[snapshot | {"delivery_target": 116}],
        campaign_changes=[change | {"setting": "datediffs", "new_value": "edited"}],
    )
    rebuilt_rows = (
        forecasts.upstream_monitor_rebuild(spark, tables).toArrow().to_pylist()
    )
    rows_by_key = {(row["campaign"], row["monitor_name"]): row for row in rebuilt_rows}
    for monitor in (TEN_HOUR_MONITOR, SEVEN_DAY_MONITOR):
        steady = rows_by_key["steady", monitor]
        assert (steady["delivered_engagements"], steady["projected_engagements"]) == (
            112,
            232,
        )
        assert (steady["projected_over_under_budget"], steady["datediffs"]) == (
            2,
            "edited",
        )
        statuses = {
            name: row["rate_classification"] for (name, _), row in rows_by_key.items()
        }
        assert statuses == {
            "steady": "Over",
            "stalled": "Under",
            "silent": "No delivery",
        }
    stalled = [
        rows_by_key["stalled", monitor]
        for monitor in (TEN_HOUR_MONITOR, SEVEN_DAY_MONITOR)
    ]
    assert stalled[0]["projected_engagements"] < stalled[1]["projected_engagements"]


def test_rebuilt_monitors_match_upstream_accuracy_as_report_input(spark, sample_tables):
    def compute_mae(monitor_output):
        tables = sample_tables.with_tables(monitor_output=monitor_output)
        joined_df = reports.projection_10_hour(spark, tables).join(
            counts_df, "campaign"
        )
        return joined_df.agg(
            F.avg(F.abs(F.col("month_projection") - F.col("monthly_sessions")))
        ).first()

    counts_df = delivery.campaign_session_counts(spark, sample_tables)
    rebuilt_df = forecasts.upstream_monitor_rebuild(spark, sample_tables)
    assert compute_mae(rebuilt_df) <= compute_mae(sample_tables.monitor_output)


@pytest.mark.parametrize(
    "target, projected_pct, proposal",
    [(101, 86.14, 4.3), (60, 145, 43.2), (42, 207.14, 999)],
)
def test_full_target_is_allocated_to_the_only_active_message_stream(
    spark, target, projected_pct, proposal
):
    recent_period = Period.weeks_before(date(2024, 2, 15), 5)
    old_period = Period.weeks_before(date(2023, 12, 15), 5)
    tables = warehouse(
        spark,
        campaign_hits=make_constant_daily_hits(
            "A", 3, recent_period, stream_name="intake"
        )
        + make_constant_daily_hits("A", 1, old_period),
        monitor_output=[forecast("A", delivery_target=1, datediffs=f"{AGE}%100 > 20")],
        custom_targets=[{"campaign": "A", "custom_target": target}],
    )
    assert collect_sorted_tuples(delivery.message_stream_pacing(spark, tables)) == [
        (
            "A",
            "intake",
            42,
            105,
            target,
            87,
            pytest.approx(projected_pct, abs=0.01),
            20,
            proposal,
        ),
        ("A", "unknown", 0, 0, 0, 0, None, 20, 999 if proposal == 999 else None),
    ]
    if proposal != 999:
        assert 87 * (100 - proposal) / (100 - 20) == pytest.approx(
            1.03 * target, abs=0.1
        )


def test_message_streams_are_not_paused_for_campaigns_below_target(spark, sample):
    paused_df = delivery.message_stream_pacing(spark, sample).filter(
        "proposed_datediff = 999"
    )
    campaigns_df = forecasts.five_week_projection(spark, sample).join(
        paused_df, "campaign", "left_semi"
    )
    assert set(collect_tuples(campaigns_df.selectExpr("mtd_sessions >= target"))) == {
        (True,)
    }
