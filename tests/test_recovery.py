"""Zip prefixes recovered from cities, on a few made-up parties."""

from mercato.plans.recovery import recovered_prefixes, with_recovered


def test_closest_known_prefix_of_the_city(spark):
    known = [(1000, "sao paulo", "SP"), (1010, "sao paulo", "SP"), (1004, "sao paulo", "rj")]
    raw = [("tie", 1005, " SÃO PAULO", "sp "), ("slash", 1009, "São Paulo / SP", "SP"),
           ("slash", 1009, "São Paulo / SP", "SP"), ("elsewhere", 7, "Nowhere", "SP"),
           ("fine", 1000, "sao paulo", "SP")]
    schema = "seller_id string, seller_zip_code_prefix int, seller_city string, seller_state string"
    stored = {r[0]: (r[0], r[1] if r[0] == "fine" else None, *r[2:]) for r in raw}.values()
    t = {"sellers": spark.createDataFrame(list(stored), schema), "geolocation": spark.createDataFrame(
        known, "geolocation_zip_code_prefix int, geolocation_city string, geolocation_state string")}
    found = recovered_prefixes(t, {"sellers": spark.createDataFrame(raw, schema)}, "seller")
    assert {tuple(r)[1:] for r in found.collect()} == {
        ("tie", 1005, 1000), ("slash", 1009, 1010), ("elsewhere", 7, None)}
    after = with_recovered(t, found, "seller")
    assert after.columns == t["sellers"].columns
    assert {r.seller_id: r.seller_zip_code_prefix for r in after.collect()} == {
        "tie": 1000, "slash": 1010, "elsewhere": None, "fine": 1000}
