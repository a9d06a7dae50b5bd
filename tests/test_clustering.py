import numpy as np
import pandas as pd
import pytest

from evmarket.operators import clustering as km
from evmarket.plans import clustering


def labelled_arrays(df):
    pdf = df.select(*km.Z_FEATURES, "cluster").toPandas()
    return pdf[list(km.Z_FEATURES)].to_numpy(), pdf["cluster"].to_numpy()


def blobs(spark, n_per=60, seed=7):
    # Three planted groups of made-up stations, well apart in location and power.
    rng = np.random.default_rng(seed)
    centres = [(-23.5, -46.6, 22.0), (-3.7, -38.5, 150.0), (-30.0, -51.2, 50.0)]
    rows = []
    for g, (la, lo, p) in enumerate(centres):
        for i in range(n_per):
            rows.append((f"{g}-{i}", la + rng.normal(0, 0.05), lo + rng.normal(0, 0.05), p + rng.normal(0, 1.0)))
    return spark.createDataFrame(rows, "id string, latitude double, longitude double, power_kw double")


def test_standardize_population_scale(spark):
    df = spark.createDataFrame([("a", 1.0, 5.0, 7.0), ("b", 3.0, 5.0, 7.0), ("c", 5.0, 5.0, 10.0)], "id string, latitude double, longitude double, power_kw double")
    z = {r.id: (r.z_latitude, r.z_longitude, r.z_power) for r in km.standardize_features(df).collect()}
    assert z["a"][0] == pytest.approx(-1.224744871) and z["a"][1] == 0.0
    arr = np.array(list(z.values()))
    assert arr.mean(axis=0) == pytest.approx([0, 0, 0], abs=1e-12)
    assert arr[:, [0, 2]].std(axis=0) == pytest.approx([1, 1])


def test_planted_blobs_recovered_and_stable(spark):
    z = km.standardize_features(blobs(spark))
    centres, inertia = km.fit_sites(z, k=3, sweep=(1, 2, 3, 4), starts=4)
    labelled = km.assign_clusters(z, centres)
    x, labels = labelled_arrays(labelled)
    groups = labelled.select("id", "cluster").toPandas()
    groups["g"] = groups["id"].str[0]
    assert groups.groupby("g")["cluster"].nunique().max() == 1
    assert groups["cluster"].nunique() == 3
    means = np.array([x[labels == c].mean(axis=0) for c in range(3)])
    d = ((x[:, None, :] - means[None]) ** 2).sum(-1)
    assert (d[np.arange(len(x)), labels] <= d.min(axis=1) * (1 + 1e-6) + 1e-12).all()
    assert inertia[1] == pytest.approx(180 * 3)
    assert inertia[1] > inertia[2] > inertia[3] >= inertia[4]
    lat_order = means[:, 0]
    assert list(lat_order) == sorted(lat_order)


def test_fewer_distinct_points_than_k(spark):
    df = spark.createDataFrame([("a", 1.0, 1.0, 1.0), ("b", 1.0, 1.0, 1.0), ("c", 2.0, 2.0, 2.0)], "id string, latitude double, longitude double, power_kw double")
    z = km.standardize_features(df)
    centres, inertia = km.fit_sites(z, k=10, sweep=(1, 2, 3), starts=2)
    labels = {r.id: r.cluster for r in km.assign_clusters(z, centres).collect()}
    assert labels["a"] == labels["b"] != labels["c"]
    assert inertia[2] == pytest.approx(0.0) and inertia[1] == pytest.approx(9.0)


def test_centres_and_map_layer(spark):
    z = km.standardize_features(blobs(spark, 20))
    centres, _ = km.fit_sites(z, k=3, sweep=(), starts=2)
    labelled = km.assign_clusters(z, centres)
    cc = km.cluster_centers(labelled)
    assert sum(r.stations for r in cc.collect()) == 60
    layer = km.cluster_map_layer(labelled, cc).collect()
    assert sum(r.kind == "centre" for r in layer) == 3
    for r in layer:
        lon, lat = r.geometry[len("POINT ("):-1].split()
        assert float(lon) == pytest.approx(r.longitude) and float(lat) == pytest.approx(r.latitude)


def test_oversampling_draws_only_points_away_from_the_centres():
    import numpy as np
    import pandas as pd

    # Six points on the only centre (w d^2 = 0) and three away from it.
    x = np.array([[0.0, 0.0, 0.0]] * 6 + [[1.0, 0.0, 0.0], [0.0, 2.0, 0.0], [0.0, 0.0, 3.0]])
    pdf = pd.DataFrame({"z_latitude": x[:, 0], "z_longitude": x[:, 1], "z_power": x[:, 2], "w": 1.0, "h": range(9)})
    step = km._sample_step({0: np.zeros((1, 3)), 1: np.zeros((1, 3))}, {0: 5, 1: 2}, 1, 42)
    out = pd.concat(list(step(iter([pdf.iloc[:4], pdf.iloc[4:]]))))
    drawn = {m: sorted(map(tuple, g[["z0", "z1", "z2"]].to_numpy())) for m, g in out.groupby("model")}
    assert drawn[0] == sorted([(1.0, 0.0, 0.0), (0.0, 2.0, 0.0), (0.0, 0.0, 3.0)])
    assert len(drawn[1]) == 2 and set(drawn[1]) <= set(drawn[0])


def test_local_seeding_picks_k_weighted_centres():
    import numpy as np

    cand = np.array([[0.0, 0, 0], [0.1, 0, 0], [10.0, 0, 0], [10.1, 0, 0], [5.0, 5, 5]])
    weight = np.array([10.0, 10.0, 10.0, 10.0, 0.5])
    centres = km._local_kmeans_pp(cand, weight, 2, np.random.default_rng(1))
    # A settled partition: every centre is the weighted mean of the candidates nearest to it.
    label = ((cand[:, None, :] - centres[None]) ** 2).sum(axis=2).argmin(axis=1)
    for c in range(2):
        members = label == c
        mean = (weight[members, None] * cand[members]).sum(axis=0) / weight[members].sum()
        assert np.allclose(centres[c], mean)
    assert sorted(np.round(centres[:, 0], 6)) == [0.170732, 10.05]
    # Fewer distinct candidates than k: the set is padded to k centres.
    assert km._local_kmeans_pp(cand[:1], weight[:1], 3, np.random.default_rng(1)).shape == (3, 3)


def test_unsettled_models_fail(spark):
    with pytest.raises(RuntimeError, match="still move"):
        km.fit_sites(km.standardize_features(blobs(spark)), k=6, sweep=(6,), starts=2, max_iter=1)


def test_many_points_settle_with_few_looks_at_all_of_them(spark, monkeypatch):
    monkeypatch.setattr(km, "MOST_CELLS", 500)
    rng = np.random.default_rng(3)
    stored = spark.createDataFrame(pd.DataFrame(rng.normal(size=(6000, 3)), columns=km.Z_FEATURES)).selectExpr(
        "*", "1.0D AS w", "xxhash64(*) AS h").persist()
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for rows in batches:
            read.add(len(rows))
            yield rows

    models = km.fit_many(stored.mapInPandas(counted, stored.schema), ks=(1, 4, 7), starts=2)
    assert read.value <= 15 * 6000
    x = stored.select(*km.Z_FEATURES).toPandas().to_numpy()
    for model in models:
        d = ((x[:, None] - model.centres) ** 2).sum(axis=2)
        label = d.argmin(axis=1)
        means = np.array([x[label == c].mean(axis=0) for c in range(model.k)])
        assert np.allclose(means, model.centres, atol=1e-6)
        assert model.cost == pytest.approx(d.min(axis=1).sum(), rel=1e-9)


def test_passes_over_few_open_points_need_no_shuffle(spark, monkeypatch):
    monkeypatch.setattr(km, "MOST_CELLS", 500)
    shuffled, collect_sums = [], km._collect_sums
    monkeypatch.setattr(km, "_collect_sums", lambda rows: shuffled.append(rows) or collect_sums(rows))
    rng = np.random.default_rng(5)
    points = spark.createDataFrame(pd.DataFrame(rng.normal(size=(3000, 3)), columns=km.Z_FEATURES)).selectExpr(
        "*", "1.0D AS w", "xxhash64(*) AS h").persist()
    models = km.fit_many(points, ks=(3, 6), starts=2)
    # Only looks at all points do; a model passes over the open ones several times after each.
    assert len(shuffled) < max(model.iterations for model in models)
    sums = points.mapInPandas(km._lloyd_step({m: model.centres for m, model in enumerate(models)}), km.STEP_SCHEMA)
    here, there = km._gather_sums(sums), collect_sums(sums)
    for m in range(len(models)):
        for one, other in zip(*(sorted(found[m], key=lambda r: r.cluster) for found in (here, there)), strict=True):
            assert (one.cluster, one.far, tuple(one.f)) == (other.cluster, other.far, tuple(other.f))
            assert [one[n] for n in ("w", "s0", "s1", "s2", "cost")] == pytest.approx([other[n] for n in ("w", "s0", "s1", "s2", "cost")])


def test_models_settle_on_cells_in_few_jobs(spark, monkeypatch):
    monkeypatch.setattr(km, "MOST_CELLS", 500)
    rng = np.random.default_rng(8)
    points = spark.createDataFrame(pd.DataFrame(rng.normal(size=(3000, 3)), columns=km.Z_FEATURES)).selectExpr(
        "*", "1.0D AS w", "xxhash64(*) AS h").persist()
    cells = km._cells(km._with_cells(points, {"cell": 500})).persist()
    cells.count()
    specs = {0: (3, 0), 1: (3, 1), 2: (8, 0)}
    spark.sparkContext.setJobGroup("cells", "models on cells")
    try:
        models = km._fit_on_cells(cells, specs, 42, km.NEAR_PASSES)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    # However many passes the models need.
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("cells")) <= 5
    for m, rows in km._step(cells, {m: model.centres for m, model in models.items()}).items():
        means = {r.cluster: [r.s0 / r.w, r.s1 / r.w, r.s2 / r.w] for r in rows}
        assert np.allclose([means[c] for c in range(specs[m][0])], models[m].centres, atol=1e-4)


def test_a_fit_reads_the_stations_once(spark, monkeypatch):
    raw = blobs(spark).selectExpr("id", "'BR' AS country_code", "latitude", "longitude", "CAST(power_kw AS string) AS power_kw")
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for rows in batches:
            read.add(len(rows))
            yield rows

    monkeypatch.setattr(clustering.src, "scan_stations", lambda *_: raw.mapInPandas(counted, raw.schema))
    assert len(clustering.kmeans_assign(spark, "", k=3, starts=2).collect()) == 180
    assert read.value == 180
