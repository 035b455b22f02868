"""Titles and teams against values worked out by hand; the catalogue rows are made up for the tests."""

from marquee.plans import titles

COLUMNS = (
    "id string, name string, year string, rating double, certificate string, duration int, genre array<string>, votes int, "
    "gross_income double, directors_id array<string>, directors_name array<string>, stars_id string, stars_name string, description string"
)


def row(title, votes=None, rating=None, gross=None, directors=(), stars="", name="n", genre=("Drama",)):
    named = [d.upper() for d in directors]
    return (title, name, "1999", rating, None, 90, list(genre), votes, gross, list(directors), named, stars, stars.upper(), None)


def test_current_row_has_most_votes_then_rating_then_greatest_values(spark):
    rows = [row("tt1", 5, 9.0), row("tt1", 7, 1.0), row("tt1", None, 9.9), row("tt2", None, None, name=None), row("tt2", name="a")]
    rows += [row("tt3", 1, 1.0, genre=["A"]), row("tt3", 1, 1.0, genre=["A", "B"])] * 2
    found = {r.id: r for r in titles.current_catalog(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert {k: r.scraped_rows for k, r in found.items()} == {"tt1": 3, "tt2": 2, "tt3": 4}
    assert found["tt1"].rating == 1.0 and found["tt2"].name == "a" and found["tt3"].genre == ["A", "B"]
    assert titles.current_catalog(spark.createDataFrame([], COLUMNS)).count() == 0


def test_teams_share_two_titles(spark):
    rows = [
        row("tt1", gross=10.0, directors=["nm1", "nm1", "x"], stars="nm2, nm3,nm1"),
        row("tt2", gross=0.0, directors=["nm1"], stars="nm2 ,nm2"),
        row("tt3", directors=["nm1", "nm4"], stars="nm2,nm5"),
        row("tt4", directors=["nm4"], stars="nm5"),
        row("tt5", directors=["nm4"], stars=""),
    ]
    found = titles.director_star_teams(spark.createDataFrame(rows, COLUMNS)).collect()
    assert sorted(map(tuple, found)) == [("nm1", "nm2", "NM1", "NM2", 3, 5.0), ("nm4", "nm5", "NM4", "NM5", 2, None)]
