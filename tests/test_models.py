"""Tests for model quality on held-out rows and for behavior with insufficient training data."""

import json
import math
import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col, when

from recordlake.models import naive_bayes, predictors, topics
from recordlake.sources.tables import read_table
from tests.support import collect_by_id, make_df, stored_row


@pytest.fixture(scope="module")
def sample_rows(spark, data_root):
    return read_table(spark, str(data_root / "sf0.01"), "shard_rows")


def read_quality_metrics(path) -> dict:
    return json.loads((path / "quality.json").read_text())


def test_score_predictions_beat_mean_baseline(sample_rows, tmp_path):
    rows = predictors.suggest_scores(sample_rows, str(tmp_path)).collect()
    errors = [
        abs(actual - predicted) for _, actual, predicted in rows if actual is not None
    ]
    metrics = read_quality_metrics(tmp_path)
    assert all(0 <= row.predicted_score <= 10 for row in rows)
    assert metrics["mean_error"] == pytest.approx(sum(errors) / len(errors))
    assert metrics["mean_error"] <= 0.75 * metrics["mean_error_of_guessing_the_mean"]


def test_weakness_predictions_beat_majority_class_baseline(sample_rows, tmp_path):
    rows = predictors.suggest_weaknesses(sample_rows, str(tmp_path)).collect()
    matches = [
        actual == predicted for _, actual, predicted in rows if actual is not None
    ]
    metrics = read_quality_metrics(tmp_path)
    assert metrics["accuracy"] == pytest.approx(sum(matches) / len(matches))
    assert metrics["accuracy"] >= metrics["accuracy_of_the_commonest"] + 0.25


def test_exploited_records_rank_above_unexploited(sample_rows, tmp_path):
    rows = predictors.rate_exploitation(sample_rows, str(tmp_path)).collect()
    pair_scores = [
        (positive.likelihood > negative.likelihood)
        + (positive.likelihood == negative.likelihood) / 2
        for positive in rows
        for negative in rows
        if positive.exploited and not negative.exploited
    ]
    assert read_quality_metrics(tmp_path)["area_under_roc"] == pytest.approx(
        sum(pair_scores) / len(pair_scores), abs=0.005
    )
    assert sum(pair_scores) / len(pair_scores) >= 0.7


def test_recent_rows_are_excluded_from_training(spark, tmp_path):
    def make_rows(year: int, text: str, score: str, count: int) -> list[dict]:
        fields = {
            "date_published": f"{year}-01-01",
            "title": text,
            "cvss_base_score": score,
        }
        return [stored_row(f"{year} {text} {n}", **fields) for n in range(count)]

    training_rows = make_rows(2024, "overflow", "9", 30) + make_rows(
        2024, "typo", "2", 30
    )
    holdout_rows = make_rows(2025, "overflow", "0", 200) + make_rows(
        2025, "typo", "10", 200
    )
    holdout_rows += make_rows(2020, "", "", 1)
    df = make_df(spark, "shard_rows", training_rows + holdout_rows)
    scores = collect_by_id(
        predictors.suggest_scores(df, str(tmp_path)), "predicted_score"
    )
    assert scores.keys() == {row["cve_id"] for row in holdout_rows}
    assert len(set(scores.values())) == 3
    assert scores["2025 typo 0"] < 3 < scores["2020  0"] < 8 < scores["2025 overflow 0"]


@pytest.mark.parametrize("common_rows", [4000, 20_000])
def test_rare_terms_and_labels_are_learned_regardless_of_dataset_size(
    spark, tmp_path, common_rows
):
    def make_word(number: int) -> str:
        return "w" + "".join(chr(ord("a") + int(digit)) for digit in str(number))

    def make_training_row(cve_id: str, title: str, weakness: str, score: str) -> dict:
        fields = {"title": title, "cwe_ids_all": weakness, "cvss_base_score": score}
        return stored_row(cve_id, date_published="2020-01-01", **fields)

    # 2,500 terms are more frequent than the predictive terms, and 2,100 labels are more
    # frequent than the rarest label.
    titles = (
        " ".join(make_word((12 * n + k) % 2500) for k in range(12))
        for n in range(common_rows)
    )
    rows = [
        make_training_row(f"common {n}", title, "CWE-79", "2")
        for n, title in enumerate(titles)
    ]
    rows += [
        make_training_row(f"other {n}", "other", f"CWE-{1000 + n // 2}", "2")
        for n in range(4200)
    ]
    rows += [
        make_training_row(f"rare {n}", "dangling pointer", "CWE-416", "9")
        for n in range(15)
    ]
    rows += [make_training_row("once", "rowhammer bit flip", "CWE-9999", "2")]
    rows += [
        stored_row(title, title=title)
        for title in ("dangling pointer", "rowhammer bit flip")
    ]
    df = make_df(spark, "shard_rows", rows)

    predictions_df = predictors.suggest_weaknesses(df, str(tmp_path / "weaknesses"))
    assert collect_by_id(predictions_df, "predicted_weakness") == {
        "dangling pointer": "CWE-416",
        "rowhammer bit flip": "CWE-9999",
    }
    scores = collect_by_id(
        predictors.suggest_scores(df, str(tmp_path / "scores")), "predicted_score"
    )
    assert scores["dangling pointer"] > 7


@pytest.mark.parametrize("common_terms", [0, 3, 1000])
def test_broadcast_and_join_predictions_match_reference_naive_bayes(
    spark, tmp_path, monkeypatch, common_terms
):
    rng = Random(1)

    def sample_terms() -> list[str]:
        return sorted(
            {f"t{int(rng.paretovariate(0.4))}" for _ in range(rng.randint(1, 9))}
        )

    training_rows = [
        {"label": f"L{rng.randrange(60)}", "terms": sample_terms()} for _ in range(400)
    ]
    training_rows += [
        {"label": label, "terms": ["tie"]} for label in ("twin b", "twin a")
    ]
    documents = [*(sample_terms() for _ in range(300)), ["tie"], ["unknown"], []]
    label_counts = Counter(row["label"] for row in training_rows)
    term_counts = Counter(
        (row["label"], term) for row in training_rows for term in row["terms"]
    )
    terms_per_label = Counter(label for label, _ in term_counts.elements())
    vocabulary = {t for _, t in term_counts}

    def predict_label(terms: list[str]) -> str:
        def neg_log_posterior(label: str) -> float:
            total = terms_per_label[label] + 0.1 * len(vocabulary)
            likelihoods = (
                (term_counts[label, term] + 0.1) / total
                for term in terms
                if term in vocabulary
            )
            return round(-math.log(label_counts[label] * math.prod(likelihoods)), 7)

        return min(
            sorted(label for label, term in term_counts if term in terms),
            key=neg_log_posterior,
        )

    monkeypatch.setattr(naive_bayes, "_MAX_COMMON_TERMS", common_terms)
    naive_bayes.fit(
        make_df(spark, "label string, terms array<string>", training_rows),
        str(tmp_path),
    )
    test_data = [
        {"cve_id": str(i), "terms": terms} for i, terms in enumerate(documents)
    ]
    test_data = make_df(spark, "cve_id string, terms array<string>", test_data)
    assert collect_by_id(naive_bayes.predict(test_data, str(tmp_path)), "guess") == {
        str(i): predict_label(terms)
        for i, terms in enumerate(documents)
        if vocabulary.intersection(terms)
    }


def test_predict_does_not_shuffle_every_record_label_pair(spark, tmp_path):
    def make_terms_df(id_column: str):
        return spark.range(500).selectExpr(
            f"string(id) {id_column}", "array('all', string(id)) terms"
        )

    naive_bayes.fit(make_terms_df("label"), str(tmp_path))
    predictions_df = naive_bayes.predict(make_terms_df("cve_id"), str(tmp_path))
    assert dict(predictions_df.collect()) == {str(n): str(n) for n in range(500)}
    plan = spark._jvm.PythonSQLUtils.explainString(
        predictions_df._jdf.queryExecution(), "formatted"
    )
    assert max(map(float, re.findall(r"rowCount=([0-9.E+]+)", plan))) <= 2 * 500


@pytest.mark.parametrize(
    ("job", "untrained", "trained"),
    [
        (predictors.suggest_scores, None, 7.5),
        (predictors.suggest_weaknesses, None, "CWE-79"),
        (predictors.rate_exploitation, 0.0, 1.0),
    ],
)
def test_predictors_handle_empty_training_set_or_single_blank_row(
    spark, tmp_path, job, untrained, trained
):
    labels = {
        "cvss_base_score": "7.5",
        "cwe_ids_all": "CWE-79 | CWE-1",
        "cisa_kev": "1",
    }
    training_row = stored_row("old", date_published="2020-01-01", **labels)
    test_row = stored_row("new")
    for name, rows, expected in [
        ("none", [test_row], untrained),
        ("one", [training_row, test_row], trained),
    ]:
        (prediction,) = job(
            make_df(spark, "shard_rows", rows), str(tmp_path / name)
        ).collect()
        assert (prediction.cve_id, prediction[-1]) == ("new", expected)


def test_topics_recover_masked_weaknesses(sample_rows, tmp_path):
    is_holdout = col("date_published") >= "2025"
    true_labels = collect_by_id(
        sample_rows.filter(is_holdout & (col("cwe_ids_all") != "")), "cwe_ids_all"
    )
    masked_df = sample_rows.withColumn(
        "cwe_ids_all", when(is_holdout, "").otherwise(col("cwe_ids_all"))
    )
    predictions = collect_by_id(
        topics.find_topics(masked_df, str(tmp_path / "topics")), "topic_weakness"
    )
    assert len(predictions) == sample_rows.count()
    matches = [
        predictions[cve_id] in weaknesses.split(" | ")
        for cve_id, weaknesses in true_labels.items()
    ]
    assert sum(matches) / len(matches) >= 0.5


@pytest.mark.parametrize("texts", [[], ["", "1 2"], ["same words"] * 6 + [""]])
def test_out_of_vocabulary_descriptions_have_no_topic(spark, tmp_path, texts):
    rows = [stored_row(str(i), description_en=text) for i, text in enumerate(texts)]
    topics_df = topics.find_topics(
        make_df(spark, "shard_rows", rows), str(tmp_path / "topics")
    )
    assert collect_by_id(topics_df, "topic_id", "topic_words") == {
        str(i): (0, "same | words") if "same" in text else (None, "")
        for i, text in enumerate(texts)
    }
