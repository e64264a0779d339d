import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from lullwatch.llm import queries
from lullwatch.llm.url_filter import Rule, apply_rules, fit_url_model, classify_urls
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    read_column_by_key,
    with_colliding_columns,
)

# All URLs in this file are synthetic test data.
URL_RULE_CASES = {
    None: ("", "", None, None),
    "example.com/en/": ("", "", None, None),
    "http://a.com": ("a.com", "", None, None),
    "http://com/?x": ("com", "/", "com/", "allow"),
    "http://telecom/": ("telecom", "/", None, None),
    "x://EXAMPLE.com/en/1#a/b": ("example.com", "/en/1", "example.com/en/", "block"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "http://m.www.example.com/en/\n": (
        "m.www.example.com",
        "/en/\n",
        "www.example.com/en/",
        "allow",
    ),
    "http://\xc9.net/fr/://a.com/": ("\xc9.net", "/fr/://a.com/", "net/fr/", "block"),
    "http://a.net:80/es/": ("a.net:80", "/es/", None, None),
    "http://a.net?/es/": ("a.net", "", None, None),
}


def make_labelled_urls(seed, count):
    rng = random.Random(seed)
    words = {
        "allow": ["news", "wiki", "docs", "shop"],
        "block": ["bets", "pills", "shop"],
    }
    verdicts = rng.choices(list(words), [3, 1], k=count)
    return [
        (
            f"http://{'-'.join(rng.choices(words[v], k=2))}.example/{rng.randrange(10**6)}",
            v,
        )
        for v in verdicts
    ]


def make_urls_df(spark, rows):
    return spark.createDataFrame(rows, "url string, verdict string")


def mean_log_probability(training_urls, url, order):
    """Return the URL's mean per-symbol log probability using Witten-Bell interpolation."""

    def iter_ngrams(text):
        symbols = ["start"] * (order - 1) + [*text.encode().lower(), "end"]
        for i in range(order - 1, len(symbols)):
            yield [tuple(symbols[i - length : i]) for length in range(order)], symbols[
                i
            ]

    counts_by_context = defaultdict(Counter)
    log_probs = []
    for contexts, symbol in (
        ngram for text in training_urls for ngram in iter_ngrams(text)
    ):
        for context in contexts:
            counts_by_context[context][symbol] += 1
    for contexts, symbol in iter_ngrams(url):
        probability = 1 / 257
        for counts in filter(None, map(counts_by_context.get, contexts)):
            probability = (counts[symbol] + len(counts) * probability) / (
                counts.total() + len(counts)
            )
        log_probs.append(math.log(probability))
    return np.mean(log_probs)


def test_longest_matching_rule_takes_precedence(spark):
    pages = with_colliding_columns(
        make_urls_df(spark, [(url, "stale") for url in URL_RULE_CASES])
    )
    result = apply_rules(pages, queries.URL_RULES)
    assert {
        url: tuple(rest)
        for url, *rest in collect_sorted_rows(
            result, "url", "host", "path", "rule", "verdict"
        )
    } == URL_RULE_CASES
    assert_colliding_columns_preserved(result)


@pytest.mark.parametrize("order", [1, 7])
def test_scores_match_reference_language_model(spark, order):
    training_rows = make_labelled_urls(1, 200)
    urls = ["", "HTTP://bets-wiki.example/12", "\N{GRINNING FACE}", "shop" * 3000]
    urls_by_class = [
        [url for url, verdict in training_rows if verdict == label]
        for label in ("block", "allow")
    ]
    score = fit_url_model(make_urls_df(spark, training_rows), order).score()
    assert dict(
        collect_sorted_rows(
            make_urls_df(spark, [(url, None) for url in urls]), "url", score
        )
    ) == pytest.approx(
        {
            url: mean_log_probability(urls_by_class[0], url, order)
            - mean_log_probability(urls_by_class[1], url, order)
            for url in urls
        }
    )


@pytest.mark.parametrize(
    ("order", "max_grams", "rejected"), [(7, 20, 200), (5, 400, 1)]
)
def test_scores_include_ngrams_beyond_in_memory_limit(
    spark, order, max_grams, rejected
):
    urls_by_class = [
        [url for url, verdict in make_labelled_urls(5, 200) if verdict == label]
        for label in ("block", "allow")
    ]
    urls_by_class[0] = urls_by_class[0][:rejected]
    training_df = make_urls_df(
        spark,
        [
            (url, label)
            for label, class_urls in zip(("block", "allow"), urls_by_class)
            for url in class_urls
        ],
    )
    model = fit_url_model(training_df, order, max_grams)
    urls = [
        None,
        "",
        "\N{GRINNING FACE}",
        "shop" * 3000,
        *urls_by_class[0][:3],
        *urls_by_class[1][:3] * 2,
    ]
    classified_df = classify_urls(
        with_colliding_columns(make_urls_df(spark, [(url, None) for url in urls])),
        [],
        model,
    )
    rows = classified_df.select("url", "score").collect()
    assert Counter(url for url, _ in rows) == Counter(urls)
    for url, score in rows:
        block_log_prob, allow_log_prob = (
            mean_log_probability(class_urls, url or "", order)
            for class_urls in urls_by_class
        )
        assert score == pytest.approx(block_log_prob - allow_log_prob, abs=1e-9)
    assert_colliding_columns_preserved(classified_df)
    with pytest.raises(ValueError, match="with_score"):
        model.score()


def test_pruned_model_is_normalized_and_accurate_on_unseen_urls(spark):
    model = fit_url_model(
        make_urls_df(spark, make_labelled_urls(2, 3000)), max_grams=400
    )
    assert len(model.accepted.grams) == 400
    for context in model.accepted.contexts[::10]:
        assert np.exp(
            model.accepted.log_probabilities(context << 9 | np.arange(1, 258), 5)
        ).sum() == pytest.approx(1)

    held_out_df = make_urls_df(spark, make_labelled_urls(3, 2000)).selectExpr(
        "url", "verdict = 'block' AS bad"
    )
    rows = collect_sorted_rows(
        classify_urls(held_out_df, [], model).selectExpr(
            "bad", "verdict = 'block'", "block_probability"
        )
    )
    y_true, y_pred, probability = np.array(rows).T
    assert np.mean(y_true == y_pred) > 0.93 and probability.mean() == pytest.approx(
        y_true.mean(), abs=0.03
    )


@pytest.mark.parametrize("rules", [[], [Rule("allow", "example")]])
def test_allows_all_urls_without_blocked_training_examples(spark, rules):
    pages = make_urls_df(
        spark, [*make_labelled_urls(4, 50), (None, None), (None, None), ("other", None)]
    )
    assert (
        collect_sorted_rows(classify_urls(pages, rules), "verdict") == [("allow",)] * 53
    )


def test_url_verdicts_covers_every_page(spark, corpus_dir):
    rows = queries.url_verdicts(spark, corpus_dir).collect()
    verdict_by_rule = {
        host + path: verdict for verdict, host, path in queries.URL_RULES
    }
    assert sorted(row.page_id for row in rows) == sorted(
        read_column_by_key(corpus_dir, "pages", "page_id", "url")
    )
    for row in rows:
        assert row.verdict == verdict_by_rule.get(
            row.rule, "block" if row.block_probability > 0.5 else "allow"
        )
