"""Small hand-worked cases for the rules that the obvious Spark function gets wrong."""

import math

import pytest
from pyspark.sql import functions as F

from tests.conftest import prepared_frame, published_frame
from wattlens.functions.expressions import truncated_number_text
from wattlens.operators import prepare, profiles, sectors, summary


def nan_zero(**kw):
    base = {f"{s}_sites": 0.0 for s in ("agri", "ind", "ter", "other")}
    base.update({f"{s}_total_mwh": 0.0 for s in ("agri", "ind", "ter", "other")})
    base.update(kw)
    return base


def leaders_of(spark, rows):
    df = sectors.dominant_sector(prepared_frame(spark, rows))
    return [r["sector"] for r in df.collect()]


def test_undefined_ratio_is_skipped_and_positive_over_zero_wins(spark):
    rows = [
        nan_zero(res_avg_mwh=5.0, pro_avg_mwh=9.0),
        nan_zero(res_avg_mwh=5.0, pro_avg_mwh=9.0, agri_total_mwh=3.0),
        nan_zero(res_avg_mwh=5.0, pro_avg_mwh=9.0, agri_total_mwh=3.0, ind_total_mwh=100.0, ind_sites=2.0),
        nan_zero(res_avg_mwh=5.0, pro_avg_mwh=9.0, agri_total_mwh=-3.0),
    ]
    assert leaders_of(spark, rows) == ["Professionnel", "Agriculture", "Agriculture", "Professionnel"]


def test_ties_go_to_the_earlier_sector(spark):
    rows = [nan_zero(res_avg_mwh=9.0, pro_avg_mwh=9.0), nan_zero()]
    assert leaders_of(spark, rows) == ["Résidentiel", "Résidentiel"]


def test_site_averages_values(spark):
    row = nan_zero(res_avg_mwh=1.5, pro_avg_mwh=2.0, agri_total_mwh=3.0, ind_total_mwh=-1.0, ter_total_mwh=10.0, ter_sites=4.0)
    r = sectors.sector_site_averages(prepared_frame(spark, [row])).first()
    assert (r["res"], r["pro"], r["ter"]) == (1.5, 2.0, 2.5)
    assert r["agri"] == math.inf and r["ind"] == -math.inf and r["other"] is None


@pytest.mark.parametrize(
    "shares,expected",
    [
        ((40, 10, 10, 10, 10.005, 19.995), "Surfaces petites(<30m2)"),
        ((40, 10, 10, 10, 10.02, 19.98), "Surfaces moyennes(>=30,<100m2)"),
        ((0, 0, 0, 0, 0, 0), "Surfaces petites(<30m2)"),
        ((10, 0, 0, 0, 0, 90), "Surfaces larges(>=100m2)"),
    ],
)
def test_surface_band_tolerance(spark, shares, expected):
    row = {f"surface_{i + 1}": float(v) for i, v in enumerate(shares)}
    assert prepare.dominant_surface_band(prepared_frame(spark, [row])).first()["surface_band"] == expected


def test_age_band_all_zero_is_old_and_recent_wins_clearly(spark):
    rows = [{}, {"age_7": 80.0, "age_1": 20.0}]
    got = [r["age_band"] for r in prepare.dominant_age_band(prepared_frame(spark, rows)).collect()]
    assert got == ["Résidences anciennes(<=1970)", "Résidences récentes(>2010)"]


def test_age_total_rounds_half_to_even(spark):
    rows = [{"age_1": 98.5}, {"age_1": 99.5}, {"age_1": 100.5}, {"age_1": 0.4}]
    got = [r["age_total"] for r in prepare.age_share_total(prepared_frame(spark, rows)).collect()]
    assert got == [98, 100, 100, 0]
    assert prepare.zero_age_share_rows(prepared_frame(spark, rows)).count() == 1


def test_rows_are_counted_not_communes(spark):
    rows = [nan_zero(year=y, ind_sites=1.0, ind_total_mwh=50.0) for y in (2018, 2019, 2020)]
    r = sectors.department_sector_counts(prepared_frame(spark, rows)).first()
    assert (r["res_n"], r["pro_n"], r["agri_n"], r["ind_n"], r["ter_n"], r["other_n"]) == (0, 0, 0, 3, 0, 0)


def test_two_level_leaders(spark):
    def led(dept, sector_col, n):
        return [nan_zero(department_code=dept, **{f"{sector_col}_sites": 1.0, f"{sector_col}_total_mwh": 99.0})] * n

    rows = led("01", "ind", 5) + led("01", "ter", 4) + led("02", "ter", 2) + led("2A", "ind", 5) + led("2A", "agri", 1)
    got = {r["sector"]: (r["department_code"], r["n"]) for r in sectors.sector_leaders(prepared_frame(spark, rows)).collect()}
    assert got == {"Industrie": ("01", 5), "Tertiaire": ("02", 2)}
    overall = {r["sector"]: (r["department_code"], r["n"]) for r in sectors.sector_top_department_overall(prepared_frame(spark, rows)).collect()}
    assert overall == {"Industrie": ("01", 5), "Tertiaire": ("01", 4), "Agriculture": ("2A", 1)}


def cuts_of(spark, metric, values):
    df = spark.createDataFrame([(metric, float(v)) for v in values], "metric string, value double")
    r = profiles.profile_cuts(df).first()
    return (r["cut_1"], r["cut_2"], r["cut_3"])


def test_rank_cuts_are_not_standard_quantiles(spark):
    assert cuts_of(spark, "conso", [10, 20, 30, 40, 50, 60, 70]) == (20, 30, 40)
    assert cuts_of(spark, "population", [10, 20, 30, 40, 50]) == (20, 30, None)
    assert cuts_of(spark, "conso", [1, 2, 3]) == (1, 1, 1)
    assert cuts_of(spark, "conso", [1, 5, 5, 9]) == (5, 5, 9)


def test_value_equal_to_a_cut_goes_up(spark):
    from wattlens.functions.expressions import class_by_cuts

    df = spark.createDataFrame([(v,) for v in (1.0, 5.0, 5.0, 9.0)], "v double")
    got = [r[0] for r in df.select(class_by_cuts("v", [F.lit(5.0), F.lit(5.0), F.lit(9.0)])).collect()]
    assert got == [0, 2, 2, 3]
    df = spark.createDataFrame([(v,) for v in (1.0, 2.0, 3.0)], "v double")
    got = [r[0] for r in df.select(class_by_cuts("v", [F.lit(1.0), F.lit(1.0), F.lit(1.0)])).collect()]
    assert got == [3, 3, 3]


def test_mode_ties_go_to_the_lowest_level(spark):
    rows = [("c", 0, 0, 0, 0, s, 0) for s in (0, 0, 2, 2)]
    df = spark.createDataFrame(
        rows, "commune_code string, conso_class int, housing_class int, heating_class int, population_class int, surface_band int, age_band int"
    )
    assert profiles.class_factor_modes(df).first()["surface"] == 0


@pytest.mark.parametrize(
    "value,text", [(0.5, "0.5"), (4.359, "4.35"), (4.35, "4.35"), (1200.0, "1200"), (-4.359, "-4.35"), (0.001, "0"), (20.0, "20")]
)
def test_label_numbers_truncate(spark, value, text):
    df = spark.createDataFrame([(value,)], "x double")
    assert df.select(truncated_number_text("x")).first()[0] == text


def test_sector_mean_is_a_mean_of_row_values(spark):
    rows = [nan_zero(agri_total_mwh=10.0, agri_sites=1.0), nan_zero(agri_total_mwh=60.0, agri_sites=3.0), nan_zero()]
    means = {r["sector"]: r["mean_mwh"] for r in sectors.sector_mean_consumption(prepared_frame(spark, rows)).collect()}
    assert means["Agriculture"] == 15.0
    assert means["Industrie"] is None
    rows.append(nan_zero(agri_total_mwh=3.0))
    means = {r["sector"]: r["mean_mwh"] for r in sectors.sector_mean_consumption(prepared_frame(spark, rows)).collect()}
    assert means["Agriculture"] == math.inf
    shares = [r["pct"] for r in sectors.sector_mean_shares(prepared_frame(spark, rows)).collect()]
    assert shares == [None] * 6


def test_sector_shares_round_half_even(spark):
    rows = [nan_zero(res_avg_mwh=1.0, pro_avg_mwh=3.0, agri_sites=1.0, ind_sites=1.0, ter_sites=1.0, other_sites=1.0)]
    shares = [r["pct"] for r in sectors.sector_mean_shares(prepared_frame(spark, rows)).collect()]
    assert shares == [25.0, 75.0, 0.0, 0.0, 0.0, 0.0]


def test_describe_interpolates_quartiles(spark):
    rows = [{"res_sites": float(v)} for v in (1, 2, 3, 4)]
    df = summary.describe_numeric(published_frame(spark, rows))
    r = df.where(F.col("column") == "res_sites").first()
    assert (r["n"], r["p25"], r["p50"], r["p75"]) == (4, 1.75, 2.5, 3.25)
    assert abs(r["std"] - 1.2909944487358056) < 1e-12
    one = summary.describe_numeric(published_frame(spark, [{"res_sites": 7.0}])).where(F.col("column") == "res_sites").first()
    assert (one["n"], one["std"], one["p25"], one["p75"]) == (1, None, 7.0, 7.0)


def test_describe_gives_empty_columns_a_row(spark):
    rows = [{"heating_pct": None}, {"heating_pct": float("nan")}]
    r = summary.describe_numeric(published_frame(spark, rows)).where(F.col("column") == "heating_pct").first()
    assert r["n"] == 0 and r["mean"] is None and r["p50"] is None


def test_preparation_keeps_missing_outline_and_drops_missing_values(spark):
    rows = [{"geo_shape": None, "geo_point": None}, {"heating_pct": float("nan")}, {"commune_name": None}, {"commune_name": ""}]
    pub = published_frame(spark, rows)
    assert prepare.prepared_rows(pub).count() == 2
    dropped = [r["missing_columns"] for r in prepare.dropped_incomplete_rows(pub).collect()]
    assert sorted(dropped) == [["commune_name"], ["heating_pct"]]


def test_complete_small_profile_case(spark):
    """Four municipalities, one of them with a row that has no residential site."""

    def row(code, year, sites, avg, coll, heat, pop, surface, age):
        r = {"commune_code": code, "year": year, "res_sites": float(sites), "res_avg_mwh": float(avg),
             "collective_pct": float(coll), "heating_pct": float(heat), "population": float(pop)}
        r[{"small": "surface_1", "medium": "surface_3", "large": "surface_6"}[surface]] = 100.0
        r[{"old": "age_1", "middle": "age_5", "recent": "age_7"}[age]] = 100.0
        return r

    rows = [
        row("A", 2016, 10, 2, 70, 5, 9000, "small", "old"),
        row("A", 2017, 30, 4, 80, 10, 10000, "small", "old"),
        row("B", 2017, 10, 5, 40, 20, 3000, "medium", "old"),
        row("C", 2017, 10, 7, 20, 30, 800, "medium", "middle"),
        row("D", 2016, 10, 9.5, 5, 40, 200, "large", "recent"),
        row("D", 2017, 0, 0, 99, 99, 999, "small", "old"),
    ]
    served = prepare.served_rows(prepared_frame(spark, rows))
    lines = [r["text"] for r in profiles.profile_report_text(profiles.consumption_profiles(served)).orderBy("line_number").collect()]
    assert lines == [
        "Conso basse(>=5,<7MWh)\t",
        "\tTaux logements coll. moyen(>=40,<80%)",
        "\tSurfaces moyennes(>=30,<100m2)",
        "\tRésidences anciennes(<=1970)",
        "\tTaux chauff. électr. bas(>=20,<30%)",
        "\tNb habitants élevé(>=3000)",
        "Conso modérée(>=7,<9.5MWh)\t",
        "\tTaux logements coll. bas(>=20,<40%)",
        "\tSurfaces moyennes(>=30,<100m2)",
        "\tRésidences âge moyen(>1970, <=2010)",
        "\tTaux chauff. électr. moyen(>=30,<40%)",
        "\tNb habitants moyen(>=800,<3000)",
        "Conso très basse(<5MWh)\t",
        "\tTaux logements coll. élevé(>=80%)",
        "\tSurfaces petites(<30m2)",
        "\tRésidences anciennes(<=1970)",
        "\tTaux chauff. électr. très bas(<20%)",
        "\tNb habitants élevé(>=3000)",
        "Conso élevée(>=9.5MWh)\t",
        "\tTaux logements coll. très bas(<20%)",
        "\tSurfaces larges(>=100m2)",
        "\tRésidences récentes(>2010)",
        "\tTaux chauff. électr. élevé(>=40%)",
        "\tNb habitants bas(<800)",
    ]
    communes = {r["commune_code"]: r for r in profiles.commune_profiles(served).collect()}
    assert communes["A"]["mean_res_mwh"] == 3.0 and communes["A"]["population"] == 10000.0


def test_sector_report_is_in_binary_order(spark):
    leaders = spark.createDataFrame(
        [("Tertiaire", "02", 2), ("Résidentiel", "07", 3), ("Professionnel", "01", 9), ("Autres", "2A", 1)],
        "sector string, department_code string, n bigint",
    )
    got = [r["text"] for r in sectors.sector_report_text(leaders).orderBy("line_number").collect()]
    assert got == [
        "Autres\tDépartement 2A (1)",
        "Professionnel\tDépartement 01 (9)",
        "Résidentiel\tDépartement 07 (3)",
        "Tertiaire\tDépartement 02 (2)",
    ]


def test_repeats_and_corrections_are_told_apart(spark):
    rows = [{"commune_code": "01004"}, {"commune_code": "01004"}, {"commune_code": "1004"},
            {"commune_code": "02001"}, {"commune_code": "02001", "population": 5.0},
            {"commune_code": "03001", "geo_shape": None}, {"commune_code": "03001", "geo_point": None}]
    got = {r["commune_code"]: (r["rows"], r["distinct_rows"]) for r in prepare.repeated_commune_years(published_frame(spark, rows)).collect()}
    assert got == {"01004": (2, 1), "02001": (2, 2), "03001": (2, 2)}
