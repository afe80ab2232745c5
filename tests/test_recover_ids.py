"""Finding the patient behind rows without a usable id. All people are made up for the tests."""

from __future__ import annotations

from carecohort.plans.recover_ids import patients_behind

WHO = "who struct<name:string,birth:string,phone:string>"


def test_every_pair_of_details_counts_once(spark):
    known = [(k, ("ana", "1960-01-01", f"555000{k:02}")) for k in range(10, 40)]  # a name and birth date that many share
    known += [
        (10, ("ana", "1961-01-01", "77777777")),  # shares name and phone as well, under an id already counted
        (50, ("ana", "1970-01-01", "77777777")),  # shares name and phone only
        (51, ("eva", "1960-01-01", "77777777")),  # shares birth date and phone only
        (60, ("budi", None, "88888888")),
        (61, ("budi", "1980-01-01", None)),
        (60, ("budi", None, "88888888")),
    ]
    unknown = [
        (("ana", "1960-01-01", "77777777"),),
        (("ana", "1960-01-01", None),),
        (("budi", "1999-09-09", "88888888"),),
        (("budi", None, None),),
        (("nobody", "1960-01-01", "12345678"),),
        ((None, None, None),),
    ]
    found = patients_behind(spark.createDataFrame(unknown * 2, WHO), spark.createDataFrame(known, f"patient_id long, {WHO}"))
    assert {tuple(r.who): (r.candidates, r.recovered_id) for r in found.collect()} == {
        ("ana", "1960-01-01", "77777777"): (32, None),
        ("ana", "1960-01-01", None): (30, None),
        ("budi", "1999-09-09", "88888888"): (1, 60),
    }


def test_people_are_not_broadcast(spark):
    who = ("ana", "1960-01-01", "77777777")
    found = patients_behind(spark.createDataFrame([(who,)], WHO), spark.createDataFrame([(1, who)], f"patient_id long, {WHO}"))
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
