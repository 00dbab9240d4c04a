"""Tests for online scoring, model retraining, odds pricing and bet settlement."""

import json

import numpy as np
import pytest

from podiumflow.models.medal_chances import MODEL_TYPES, PRIOR_PROBABILITY
from podiumflow.session import run_concurrently
from podiumflow.sources.dataset import RESULT_MESSAGES, read_table
from podiumflow.sources.replay import (
    create_backlog_topic,
    create_batched_topic,
    create_scratch_topic,
)
from podiumflow.sources.schemas import empty_table
from podiumflow.sources.topics import FolderTopic
from podiumflow.streaming.odds import (
    MIN_ODDS,
    OddsBook,
    PricingTerms,
    price_contests,
    stream_odds_adjustment,
)
from podiumflow.streaming.scoring import (
    OnlineScorer,
    stream_medal_scoring,
    stream_model_retraining,
)
from podiumflow.streaming.settlement import odds_settlement, settle_prices
from tests.brute_force import group_rows, roc_auc
from tests.builders import TopicProducer, crash_after_next, entry, results, table
from tests.compare import assert_rows, sql_rows, collect_tuples

JOBS = [
    stream_odds_adjustment,
    odds_settlement,
    stream_model_retraining,
    stream_medal_scoring,
]
CURRENT_ENTRANTS_SQL = """
SELECT contest_id, athlete_id, result_id,
    coalesce(bool_or(trim(lower(medal), ' ') IN ('gold', 'silver', 'bronze')), false) AS won
FROM decoded_results
JOIN standing_messages USING (msg_partition, msg_offset)
WHERE contest_id IS NOT NULL
GROUP BY ALL
HAVING count(sport) > 0
"""
SCORABLE_EVENTS_SQL = """
SELECT msg_partition, msg_offset, athlete_id, trim(lower(sport), ' '),
    coalesce(trim(lower(medal), ' ') IN ('gold', 'silver', 'bronze'), false)
FROM decoded_results
WHERE sport IS NOT NULL
    AND athlete_id IN (SELECT athlete_id FROM finite_bio WHERE height + weight IS NOT NULL)
"""


@pytest.fixture
def feed(spark, tmp_path):
    return TopicProducer(spark, tmp_path / "topic")


@pytest.fixture
def profiles(spark):
    schema = "athlete_id bigint, sex string, home_country string, height double, weight double"
    return table(spark, schema, [(n, "male", "xaa", 175.0, 70.0) for n in range(10)])


@pytest.mark.parametrize("job", [stream_medal_scoring, stream_model_retraining])
def test_every_scorable_message_is_scored_once(result_of, data_dir, sample_dir, job):
    scores = collect_tuples(result_of(job, data_dir))
    assert_rows([row[:5] for row in scores], sql_rows(data_dir, SCORABLE_EVENTS_SQL))
    labels, probabilities = zip(*(row[4:6] for row in scores))
    assert 0 < min(probabilities) and max(probabilities) < 1
    # Medals in the edge-case dataset are random, so only the sample has predictive signal.
    if data_dir == sample_dir:
        assert roc_auc(labels, probabilities) >= 0.7


def test_online_scorer_retrains_excluding_duplicates_and_retractions(
    spark, feed, profiles, tmp_path
):
    history = table(
        spark,
        "sport string, sex string, country_noc string, height double, weight double, "
        "n bigint, n_won bigint",
        [],
    )
    wins = [entry(1, result_id=n, medal="Gold") for n in range(30)]
    feed.send(*wins, *wins)
    scorer = OnlineScorer(spark, f"{tmp_path}/scorer", retrain_every=1)
    query = scorer.follow(feed.topic, profiles, history).start("100 milliseconds")
    for retracted_key in ("7", "8"):
        query.processAllAvailable()
        feed.send(entry(2), None, key=retracted_key)
    query.processAllAvailable()
    query.stop()

    prob_by_version = dict(
        collect_tuples(scorer.read().select("model_version", "probability").distinct())
    )
    assert (
        prob_by_version[0] == PRIOR_PROBABILITY
        and prob_by_version[1] > prob_by_version[2] > 0.9
    )
    for version, n_examples in ((1, 30), (2, 29)):
        models = scorer.models.read(before=version + 1)
        assert_rows(models.select("sport", "n_examples"), [("judo", n_examples)])


def test_odds_reflect_entrants_form_and_corrections(spark, feed, profiles, tmp_path):
    def make_contest_entry(contest_id, athlete_id, **overrides):
        return entry(athlete_id, contest_id=contest_id, **overrides)

    book = OddsBook(spark, f"{tmp_path}/book", PricingTerms(margin=0.25), form_prior=1)
    topic = create_scratch_topic(spark)
    job = book.follow(feed.topic, profiles, empty_table(spark, MODEL_TYPES), topic)
    feed.send(make_contest_entry(1, 0, country_noc="XBB", medal="Gold"), key="winner")
    feed.send(make_contest_entry(2, 5), key="scratched")
    feed.send(*(make_contest_entry(2, n) for n in range(5)))
    job.drain()
    prices = book.read().select(
        "contest_id", "n_entrants", "medal_chance", "decimal_odds"
    )
    assert_rows(prices, [(1, 1, 0.99, MIN_ODDS), *[(2, 6, 0.5, 1.6)] * 6])

    feed.send(make_contest_entry(2, 6, country_noc="XBB"), time="2024-03-02")
    job.drain()
    form = (1 + 1) / (PRIOR_PROBABILITY + 1)
    # With odds x for six entrants and form * x for the seventh, the probabilities sum to 3.
    x = float(np.roots([4 * form, 3 - 2 * form, -3]).max())
    in_form_prob = form * x / (1 + form * x)
    baseline_prob = x / (1 + x)
    assert in_form_prob + 6 * baseline_prob == pytest.approx(3)
    assert_rows(
        book.read().select("contest_id", "batch_no", "form", "medal_chance"),
        [
            (1, 0, 1.0, 0.99),
            (2, 1, form, in_form_prob),
            *[(2, 1, 1.0, baseline_prob)] * 6,
        ],
    )
    published = collect_tuples(topic.read().select("msg_key", "msg_value"))
    assert len(published) == 7 + 7
    assert all(int(key) == json.loads(value)["contest_id"] for key, value in published)

    feed.send(
        make_contest_entry(1, 0, country_noc="XBB"), key="winner", time="2024-03-03"
    )
    feed.send(None, key="scratched", time="2024-03-03")
    feed.send(make_contest_entry(3, 7, country_noc="XBB"), time="2024-03-04")
    with crash_after_next(FolderTopic, "publish"):
        job.drain()
    job.drain()
    form_without_medal = (0 + 1) / (2 * PRIOR_PROBABILITY + 1)
    assert_rows(
        book.read().select("contest_id", "n_entrants", "form"),
        [(1, 1, 1.0), (2, 6, form), *[(2, 6, 1.0)] * 5, (3, 1, form_without_medal)],
    )
    retraction = {"contest_id": 2, "athlete_id": 5, "batch_no": 2, "stands": False}
    assert retraction in [
        json.loads(value)
        for (value,) in collect_tuples(topic.read().select("msg_value"))
    ]


def test_prices_are_independent_of_batching_and_arrival_order(
    spark, awkward_dir, profiles, tmp_path
):
    messages = read_table(spark, awkward_dir, RESULT_MESSAGES)
    models = empty_table(spark, MODEL_TYPES)
    topics = {
        "two": create_batched_topic(messages, 2),
        "five": create_backlog_topic(messages, 104, ["msg_partition"]),
    }

    def compute_final_prices(name):
        book = OddsBook(spark, f"{tmp_path}/{name}")
        book.follow(topics[name], profiles, models, create_scratch_topic(spark)).drain()
        return collect_tuples(book.read().drop("batch_no"))

    prices = run_concurrently(spark, compute_final_prices, list(topics))
    assert len({row[6] for row in prices["two"]}) > 5
    assert_rows(prices["five"], prices["two"])


def test_probabilities_sum_to_medal_count_in_unbalanced_contests(spark):
    probs_by_contest = {
        1: np.random.default_rng(7).uniform(0.3, 0.7, 300),
        2: [0.9, 0.9, *[0.02] * 30],
        3: [0.0] * 5,
        4: [1.0] * 5,
    }
    rows = [
        (contest, prob, 1.0)
        for contest, probs in probs_by_contest.items()
        for prob in probs
    ]
    entrants = table(spark, "contest_id bigint, model_chance double, form double", rows)
    prices = price_contests(entrants, PricingTerms(longest_odds=20.0))
    totals = prices.groupBy("contest_id").sum("medal_chance")
    assert_rows(
        totals, [(contest, 3.0) for contest in probs_by_contest], tolerance=1e-3
    )
    capped = (
        prices.filter("is_capped")
        .selectExpr("decimal_odds", "uncapped_odds > 20")
        .distinct()
    )
    assert_rows(capped, [(20.0, True)])
    assert prices.filter("NOT is_capped AND uncapped_odds > 20").isEmpty()
    assert price_contests(entrants, PricingTerms()).filter("is_capped").isEmpty()


def test_every_current_entrant_has_one_calibrated_price(
    result_of, data_dir, sample_dir
):
    won_by_entrant = {
        row[:3]: row[3] for row in sql_rows(data_dir, CURRENT_ENTRANTS_SQL)
    }
    prices = result_of(stream_odds_adjustment, data_dir)
    price_rows = collect_tuples(
        prices["contest_id", "athlete_id", "result_id", "medal_chance", "model_chance"]
    )
    assert_rows([row[:3] for row in price_rows], won_by_entrant)

    contest_prices = prices.select(
        "contest_id", "n_entrants", "medal_chance", "decimal_odds"
    )
    for (_, n_entrants), entrant_prices in group_rows(
        collect_tuples(contest_prices), 2
    ).items():
        assert n_entrants == len(entrant_prices)
        assert all(
            odds >= MIN_ODDS and prob * odds < 1 for prob, odds in entrant_prices
        )
    if data_dir == sample_dir:
        price_error, model_error = np.array(
            [np.subtract(row[3:], won_by_entrant[row[:3]]) for row in price_rows]
        ).T
        assert abs(price_error.mean()) <= 0.03
        assert (price_error**2).mean() < (model_error**2).mean()


def test_bets_are_settled_once_and_void_without_a_result(spark):
    prices = table(
        spark,
        "sport string, contest_id bigint, athlete_id bigint, result_id bigint, "
        "medal_chance double, decimal_odds double",
        [
            ("judo", 1, 1, None, 0.5, 1.5),
            ("judo", 1, 2, 12, 0.25, 3.0),
            ("judo", 1, 3, 13, 0.01, 99.0),
            ("polo", 2, 1, 14, 0.5, 1.9),
        ],
    )
    current_results = [
        (1, 1, None, "gold"),
        (1, 1, None, None),
        (1, 2, 12, "none"),
        (9, 9, 9, "gold"),
    ]
    columns = "contest_id athlete_id result_id medal"
    prices = prices.selectExpr(
        "*",
        "athlete_id = 1 AS is_capped",
        "IF(is_capped, 2D, decimal_odds) AS uncapped_odds",
    )
    assert_rows(
        settle_prices(prices, results(spark, columns, *current_results)),
        [("judo", 2, 1, 1, 0.25, 0.25, 1, 0.0), ("polo", 0, 1, 0, None, None, 1, None)],
    )


def test_every_priced_entrant_is_settled_using_latest_message(result_of, data_dir):
    expected_sql = (
        f"SELECT count(*), 0, count(*) FILTER (WHERE won) FROM ({CURRENT_ENTRANTS_SQL})"
    )
    totals = (
        result_of(odds_settlement, data_dir)
        .groupBy()
        .sum("n_settled", "n_void", "n_won")
    )
    assert_rows(totals, sql_rows(data_dir, expected_sql))
