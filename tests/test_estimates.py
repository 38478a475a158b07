"""Validate sketches against exact results and models against held-out verdicts."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from nightledger.fraud.verdicts import get_latest_verdicts
from nightledger.models import fraud_score, segments
from nightledger.models.features import (
    build_behaviour_features,
    enrich_with_terminal_city,
)
from nightledger.operators import sketches
from nightledger.queries import estimates
from nightledger.queries.common_sql import DISTINCT_FACTS, LATEST_VERDICTS, current
from nightledger.schemas import CASE_REVIEWS, DECLINED, FACTS
from nightledger.sources.exports import Export
from nightledger.sources.store import Store
from tests.building import parse_timestamp, fact, create_dataframe, write_export
from tests.comparing import connect_duckdb, collect_row_counts

CUTOFF = date(2020, 4, 29)


@pytest.fixture(params=["sample_export", "awkward_export", "empty_export"])
def any_export(request):
    return request.getfixturevalue(request.param)


def sql(export_dir, statement):
    with connect_duckdb(export_dir) as connection:
        return connection.sql(statement).fetchall()


def get_first_transaction_times(export_dir):
    return dict(
        sql(
            export_dir,
            "SELECT trans_id, min(trans_date) FROM fact_transactions GROUP BY ALL",
        )
    )


def area_under_roc(scores, export_dir):
    labelled_scores = [
        (scores[trans_id], is_fraud)
        for trans_id, is_fraud in sql(export_dir, LATEST_VERDICTS)
        if trans_id in scores
    ]
    negative_scores = sorted(
        score for score, is_fraud in labelled_scores if not is_fraud
    )
    doubled_ranks = [
        bisect_left(negative_scores, score) + bisect_right(negative_scores, score)
        for score, is_fraud in labelled_scores
        if is_fraud
    ]
    return sum(doubled_ranks) / (2 * len(doubled_ranks) * len(negative_scores))


def test_active_cards(spark, any_export):
    cards_by_city_day = defaultdict(list)
    from_clause = (
        f"FROM fact_transactions JOIN {current('terminals')} ON terminal = terminal_id"
    )
    for city, day, card in sql(
        any_export, f"SELECT terminal_city, trans_date::DATE, card_num {from_clause}"
    ):
        cards_by_city_day[city, day].append(card)

    rows = estimates.approx_active_cards(spark, any_export).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, len(cards)) for key, cards in cards_by_city_day.items()
    )
    for city, day, _, cards_day, cards_week in rows:
        weekly_cards = {
            card
            for offset in range(7)
            for card in cards_by_city_day.get((city, day - timedelta(offset)), [])
        }
        assert (cards_day, cards_week) == pytest.approx(
            (len(set(cards_by_city_day[city, day])), len(weekly_cards)), rel=0.05, abs=2
        )


def test_amount_quantiles(spark, any_export):
    statement = "SELECT oper_type, oper_result, list(amt ORDER BY amt) FROM fact_transactions GROUP BY ALL"
    groups = sql(any_export, statement)
    rows = estimates.approx_amount_quantiles(spark, any_export).collect()
    for row, (*group_key, amounts) in zip(sorted(rows), sorted(groups), strict=True):
        assert row[:3] == (*group_key, len(amounts))
        for name, quantile in sketches.QUANTILES.items():
            assert row[name] in amounts
            assert (
                bisect_left(amounts, row[name]) <= (quantile + 0.001) * len(amounts) + 1
            )
            assert (
                bisect_right(amounts, row[name])
                >= (quantile - 0.001) * len(amounts) - 1
            )


def test_quantiles_preserve_decimal_precision_for_large_amounts(spark):
    low = Decimal("-1234567890123456.78")
    high = Decimal("9999999999999999.99")
    facts_df = create_dataframe(
        spark, FACTS, [fact("05-02 10:00", amt) for amt in [low] * 7 + [high] * 3]
    )
    assert sketches.estimate_amount_quantiles(facts_df).first()[3:] == (low, high, high)


def assert_heavy_hitters(rows, exact_counts):
    total = exact_counts.total() / 2
    estimated_counts = {(kind, key): estimate for kind, key, estimate in rows}
    assert len(estimated_counts) == len(rows)
    assert {
        key for key, count in exact_counts.items() if count >= 0.005 * total
    } <= estimated_counts.keys()
    assert all(
        exact_counts[key] >= 0.004 * total
        and abs(exact_counts[key] - estimated_counts[key]) <= 0.001 * total
        for key in estimated_counts
    )


def test_heavy_hitters(spark, any_export):
    keys_sql = "SELECT 'card', card_num FROM fact_transactions UNION ALL SELECT 'terminal', terminal FROM fact_transactions"
    assert_heavy_hitters(
        estimates.approx_heavy_keys(spark, any_export).collect(),
        Counter(sql(any_export, keys_sql)),
    )


def test_early_heavy_hitters_are_retained_when_cardinality_exceeds_sketch_capacity(
    spark,
):
    key = (
        F.when(F.col("id") < 1500, "heavy")
        .when(F.col("id") < 2699, "light")
        .otherwise(F.col("id").cast("string"))
    )
    facts_df = spark.range(300_000, numPartitions=3).select(
        key.alias("card_num"), F.lit("").alias("terminal")
    )
    rows = sketches.find_heavy_hitters(facts_df).collect()
    assert_heavy_hitters(
        rows,
        collect_row_counts(
            facts_df.selectExpr("stack(2, 'card', card_num, 'terminal', terminal)")
        ),
    )
    assert len(rows) == 2


def test_every_transaction_on_or_after_cutoff_gets_fraud_score(spark, any_export):
    rows = estimates.fraud_score_model(spark, any_export).collect()
    expected_ids = [
        trans_id
        for trans_id, time in get_first_transaction_times(any_export).items()
        if time.date() >= CUTOFF
    ]
    assert sorted(row.trans_id for row in rows) == sorted(expected_ids)
    assert all(0 <= row.score <= 1 for row in rows)


def test_fraud_score_generalises_without_label_leakage(spark, store, sample_export):
    export = Export(spark, sample_export)
    features_df = build_behaviour_features(
        enrich_with_terminal_city(export.read(FACTS), export.histories)
    )
    verdicts_df = get_latest_verdicts(export.read(CASE_REVIEWS))
    scores = dict(
        fraud_score.train_and_score(store, features_df, verdicts_df, CUTOFF).collect()
    )
    auc = area_under_roc(scores, sample_export)
    assert auc >= 0.85
    assert store.steps("evaluate")[-1].notes["area_under_roc"] == pytest.approx(
        auc, abs=0.001
    )

    train_verdicts_df = verdicts_df.join(
        export.read(FACTS).filter(f"trans_date < date'{CUTOFF}'"),
        "trans_id",
        "left_semi",
    )
    assert dict(
        fraud_score.train_and_score(
            store, features_df, train_verdicts_df, CUTOFF
        ).collect()
    ) == pytest.approx(scores)


def test_fraud_score_is_constant_with_single_class_training_data(spark, tmp_path):
    facts = [
        fact("04-20 10:00", trans_id="old"),
        fact("05-01 10:00", trans_id="a"),
        fact("05-01 03:00", 9, DECLINED),
    ]
    export_dir = write_export(
        tmp_path,
        {
            FACTS: facts,
            CASE_REVIEWS: [(1, "old", parse_timestamp("04-21 10:00"), True)],
        },
    )
    assert dict(estimates.fraud_score_model(spark, export_dir).collect()) == {
        "a": 0.5,
        "t": 0.5,
    }


def test_every_transaction_gets_finite_anomaly_score(spark, any_export):
    rows = estimates.unusual_transactions(spark, any_export).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        get_first_transaction_times(any_export).items()
    )
    assert all(math.isfinite(row.score) for row in rows)


def test_anomaly_score_detects_confirmed_fraud(spark, sample_export):
    scores_df = estimates.unusual_transactions(spark, sample_export).select(
        "trans_id", "score"
    )
    assert area_under_roc(dict(scores_df.collect()), sample_export) >= 0.8


def test_anomaly_score_is_finite_for_min_and_max_timestamps(spark, tmp_path):
    facts = [
        fact(time, "-9999999999999999.99", trans_id=str(time))
        for time in (datetime.min, datetime.max)
    ]
    scores_df = estimates.unusual_transactions(
        spark, write_export(tmp_path, {FACTS: facts})
    ).select("score")
    assert [math.isfinite(row.score) for row in scores_df.collect()] == [True, True]


def test_card_segments(spark, any_export):
    features_sql = "avg(ln(1 + abs(amt)::DOUBLE)), avg((oper_result = 'Отказ')::INT), avg((oper_type = 'Снятие')::INT)"
    expected = sql(
        any_export,
        f"SELECT card_num, {features_sql} FROM {DISTINCT_FACTS} GROUP BY ALL",
    )
    rows = estimates.card_segments(spark, any_export).collect()
    for row, expected_row in zip(sorted(rows), sorted(expected), strict=True):
        assert row[:4] == pytest.approx(expected_row)
        assert row.segment in range(4)


def test_segments_are_compact_and_cards_are_assigned_to_nearest_centroid(
    spark, sample_export
):
    rows = estimates.card_segments(spark, sample_export).collect()
    points, labels = np.array([row[1:4] for row in rows]), np.array(
        [row.segment for row in rows]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(4)]
    )
    assert (
        np.mean(
            ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
        )
        >= 0.99
    )
    assert ((points - centroids[labels]) ** 2).sum() <= 0.4 * (points**2).sum()


@pytest.mark.parametrize("amounts", [[7, 7, 7], [7, 7, 900]])
def test_reloaded_model_assigns_identical_cards_to_same_segment(spark, store, amounts):
    facts = [
        fact("05-02 10:00", amt, card=str(index)) for index, amt in enumerate(amounts)
    ]
    features_df = segments.build_card_features(create_dataframe(spark, FACTS, facts))
    segments.fit_segments(store, features_df)
    assignments = segments.with_segment(Store(spark, store.root), features_df).collect()
    assert sorted(Counter(row.segment for row in assignments).values()) == sorted(
        Counter(amounts).values()
    )
