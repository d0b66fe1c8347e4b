"""Report tests on small synthetic inputs with hand-computed results, covering ties, boundary values and nulls."""

from __future__ import annotations

import hashlib
import math

import pytest
from pytest import approx

from moodstream.plans.directory import discover_queries
from tests import samples
from tests.samples import timestamp_at, make_post, collect_sorted_rows

DAYS = [timestamp_at(days=offset).date() for offset in range(4)]
PUBLISHED_MODEL_TABLES = {
    "saved_models": [(1, timestamp_at(), 0.0), (2, timestamp_at(days=9), -0.125)],
    "model_terms": [
        *(
            (1, term, weight)
            for term, weight in {"good": -1.0, "bad": 1.0, "film": 1.0}.items()
        ),
        *(
            (2, term, weight)
            for term, weight in {
                "good": 1.0,
                "bad": -1.5,
                "film": 0.25,
                "dull": -1.0,
            }.items()
        ),
    ],
    "stop_words": [("the",)],
}
# Under model 2, the five rows with valid labels have margins 0.875, 0.125, 0.125, -1.625 and -0.125.
HAND_LABELS = [
    ("good", 1.0),
    ("film", 1.0),
    ("film", 0.0),
    ("bad", 0.0),
    (None, 1.0),
    ("good", 2.0),
    ("bad", None),
]
REVIEW_SHEET_ROWS = [(None, text, None, label) for text, label in HAND_LABELS]


@pytest.fixture
def report(spark, tmp_path):
    def run_report(query_name, **tables):
        samples.write_tables(tmp_path, PUBLISHED_MODEL_TABLES | tables)
        return collect_sorted_rows(discover_queries()[query_name](spark, str(tmp_path)))

    return run_report


def test_trending_words_require_five_occurrences_and_compare_with_previous_calendar_day(
    report,
):
    posts = [
        make_post(1, "good " * 9 + "film " * 4),
        make_post(2, "good good film plot cast " * 5 + "dull " * 4, days=1),
        make_post(3, None, days=1),
        *[make_post(4, "good", days=3)] * 5,
    ]
    assert report("trending_words", posts=posts) == [
        (DAYS[1], 1, "cast", 5, 0, 5.0),
        (DAYS[1], 2, "plot", 5, 0, 5.0),
        (DAYS[1], 3, "good", 10, 9, 1.0),
        (DAYS[1], 4, "film", 5, 4, 1.0),
        (DAYS[3], 1, "good", 5, 0, 5.0),
    ]


def test_stop_word_candidate_thresholds_are_inclusive(report):
    # 22 of the 40 rows with valid labels are positive, so positive rates from 0.5 to 0.6 qualify.
    positive_texts = (
        ["five five four half over"] * 2
        + ["five half over"]
        + ["over"] * 2
        + [None] * 17
    )
    negative_texts = ["five four half over"] * 2 + ["half over"] + ["the"] * 15
    rows = [
        *((1.0, text) for text in positive_texts),
        *((0.0, text) for text in negative_texts),
        (2.0, "four"),
        (None, "four"),
    ]
    corpus = [(post_id, *row) for post_id, row in enumerate(rows)]
    assert report("stop_word_candidates", labelled_posts=corpus) == [
        ("five", 5, 0.6),
        ("half", 6, 0.5),
    ]


def test_coverage_distinguishes_tokenless_from_out_of_vocabulary_posts(report):
    posts = [
        make_post(1, "good good zebra"),
        make_post(2, "zebra yak"),
        make_post(3, None),
        make_post(4, "the"),
        make_post(5, "", days=1),
    ]
    assert report("vocabulary_coverage", posts=posts) == [
        (DAYS[0], 4, 2, 1, 5, 2, 0.4),
        (DAYS[1], 1, 1, 0, 0, 0, None),
    ]


def test_explanations_use_earliest_record_and_break_ties_by_term(report):
    posts = [
        make_post(1, "good", hours=1),
        make_post(1, "good dull bad" + " film" * 4),
        make_post(2, "zebra"),
        *[make_post(3, "film")] * 2,
    ]
    assert report("explain_predictions", posts=posts) == [
        (1, 1, "bad", -1.5, 0.0),
        (1, 2, "dull", -1.0, 0.0),
        (1, 3, "film", 1.0, 0.0),
        (3, 1, "film", 0.25, 1.0),
    ]


def test_tags_count_once_per_post_and_only_at_word_start(report):
    texts = {
        1: "good #Fun #fun @ann",
        2: "bad #fun a#no _@no #",
        3: "#fun #solo_1",
        4: None,
    }
    posts = [
        *(make_post(post_id, text) for post_id, text in texts.items()),
        make_post(1, "bad #late", hours=1),
    ]
    assert report("tag_sentiment", posts=posts) == [
        ("#fun", 3, 2, 0.5),
        ("#solo_1", 1, 0, None),
        ("@ann", 1, 1, 1.0),
    ]


def test_top_words_by_sentiment_are_limited_to_ten_despite_ties(report):
    tied_words = [letter * 3 for letter in "abcdefghij"]
    posts = [
        make_post(1, " ".join(["good", *reversed(tied_words), "good"])),
        *[make_post(2, "zebra bad")] * 2,
        make_post(3, None),
    ]
    assert report("top_words_by_sentiment", posts=posts) == [
        (DAYS[0], 0.0, 1, "bad", 2),
        (DAYS[0], 0.0, 2, "zebra", 2),
        (DAYS[0], 1.0, 1, "good", 2),
        *(
            (DAYS[0], 1.0, rank, word, 1)
            for rank, word in enumerate(tied_words[:9], start=2)
        ),
    ]


def test_model_disagreement_skips_tokenless_posts_and_treats_zero_margin_as_negative(
    report,
):
    posts = [
        make_post(1, text)
        for text in ("good", "good", "bad", "film", "zebra", "the", None)
    ]
    assert report("model_disagreement", posts=posts) == [(1, 2, 5, 2, 1, 0.4)]


def test_audit_by_day_uses_date_of_earliest_record(report):
    posts = [make_post(1, "", days=1), make_post(1, ""), make_post(2, "", days=1)]
    labels = [
        (1, 1.0, 1.0),
        (1, 1.0, 1.0),
        (1, 1.0, 0.0),
        (1, math.nan, 1.0),
        (2, 0.0, 2.0),
        (2, 1.0, None),
    ]
    audit_rows = [
        (post_id, None, prediction, label)
        for post_id, prediction, label in [*labels, (None, 0.0, 0.0), (99, 1.0, 0.0)]
    ]
    assert report("audit_by_day", posts=posts, audit_sheet=audit_rows) == [
        (DAYS[0], 3, approx(2 / 3), approx(0.8 * 2 / 3)),
        (DAYS[1], 1, 0.0, 0.0),
        (None, 2, 0.5, approx(2 / 3)),
    ]


def test_audit_sample_takes_up_to_fifty_rows_per_stratum(report):
    posts = [make_post(post_id, " good ") for post_id in range(60)] + [
        make_post(60, "bad")
    ] * 2
    posts += [make_post(61, None), make_post(61, "bad", hours=1)]
    sampled_ids = sorted(
        range(60), key=lambda post_id: hashlib.md5(f"42:{post_id}".encode()).hexdigest()
    )[:50]
    expected = [
        (post_id, DAYS[0], 1.0, " good ", 1.2) for post_id in sorted(sampled_ids)
    ]
    assert report("audit_sample", posts=posts) == [
        *expected,
        (60, DAYS[0], 0.0, "bad", 1.0),
    ]


def test_saved_model_audit_counts_tied_margins_as_half_in_auc(report):
    expected = [
        (1, 5, approx(0.6 / 3), approx(1 / 6)),
        (2, 5, approx(0.6 * 2 / 3 + 0.4 / 2), 0.75),
    ]
    assert report("audit_saved_models", audit_sheet=REVIEW_SHEET_ROWS) == expected


def test_margin_equal_to_threshold_counts_as_positive(report):
    assert report("threshold_sweep", audit_sheet=REVIEW_SHEET_ROWS) == [
        (-1.625, 3, 2, 0.6, 1.0),
        (-0.125, 3, 1, 0.75, 1.0),
        (0.125, 2, 1, approx(2 / 3), approx(2 / 3)),
        (0.875, 1, 0, 1.0, approx(1 / 3)),
    ]


@pytest.mark.parametrize("n_tokenless", [0, 1])
def test_tf_idf_counts_tokenless_rows_and_includes_zero_weights(report, n_tokenless):
    texts = [
        "good good good film",
        *["good film rare"] * 4,
        "film",
        *[None] * n_tokenless,
    ]
    good_idf, film_idf = (
        math.log((len(texts) + 1) / (doc_freq + 1)) for doc_freq in (5, 6)
    )
    expected = [
        (post_id, 0, "good", approx(good_idf * (3 if post_id == 0 else 1)))
        for post_id in range(5)
    ]
    expected += [(post_id, 1, "film", approx(film_idf)) for post_id in range(6)]
    corpus = [(post_id, None, text) for post_id, text in enumerate(texts)]
    assert report("tf_idf", labelled_posts=corpus) == sorted(
        expected, key=lambda row: row[:2]
    )
