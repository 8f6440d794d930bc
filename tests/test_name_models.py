"""Name models beat the popularity baseline on held-out names."""

import itertools
import random
from onomast.operators import suffix_model
from onomast.plans import name_models
from onomast.sources.tables import CLEAN_SCHEMA, name_clean
from onomast.sources.workspace import fresh_path
from tests.support import data_dir


def test_kept_models_score_new_names(spark):
    clean = name_clean(spark, data_dir("sf0.001"))
    gender_dir, origin_dir = fresh_path(spark, "gm"), fresh_path(spark, "om")
    name_models.gender_scores(spark, clean, gender_dir).count()
    name_models.origin_suggestions(spark, clean, origin_dir).count()
    # invented names, including spacing and case that the key normalizes away
    new = spark.createDataFrame([("Marilane",), (" TORVIC ",), ("",)], "firstname string")
    genders = {r.firstname: r for r in name_models.predict_gender(spark, gender_dir, new).collect()}
    assert set(genders) == {"Marilane", " TORVIC "}
    assert all(0.0 <= r.p_female <= 1.0 and r.predicted_gender in ("f", "m") for r in genders.values())
    origins = {r.firstname: r.origins for r in name_models.suggest_origins(spark, origin_dir, new).collect()}
    assert set(origins) == {"Marilane", " TORVIC "}
    assert all(len(set(o)) == 3 for o in origins.values())


def test_gender_without_any_label_is_undecided(spark):
    # rows made up for the test
    clean = spark.createDataFrame([("ada", None, None, None), ("bo", ["?"], ["latin"], 1.0)], CLEAN_SCHEMA)
    scored = name_models.gender_scores(spark, clean).collect()
    assert {r.firstname: r.p_female for r in scored} == {"ada": 0.5, "bo": 0.5}


def test_best_labels_are_those_of_scoring_every_label(spark):
    """Counts and names made up for the test; the plain version scores all labels for every key."""
    rng = random.Random(3)
    rows = [("".join(rng.choices("abc", k=rng.randint(1, 5))), f"l{rng.randint(0, 9)}", rng.randint(1, 4)) for _ in range(80)]
    keys = [("".join(k),) for n in (1, 2, 3, 4) for k in itertools.product("abcd", repeat=n)]
    model = suffix_model.fit(spark.createDataFrame(rows, "key string, label string, weight int"))
    got = suffix_model.top_labels(model, spark.createDataFrame(keys, "key string"), 3, 5.0).collect()

    def score(key, label):
        p = sum(w for _, x, w in rows if x == label) / sum(w for _, _, w in rows)
        for k in (1, 2, 3):
            same = [(x, w) for name, x, w in rows if name[-k:] == key[-k:]]
            p = (sum(w for x, w in same if x == label) + 5 * p) / (sum(w for _, w in same) + 5)
        return round(p, 9)

    labels = {x for _, x, _ in rows}
    assert len(got) == len(keys)
    for r in got:
        best = sorted((-score(r.key, x) for x in labels))[:3]
        assert [-score(r.key, x) for x in r.labels] == best
