"""Episodes of uncontrolled blood pressure: against a walk over each patient's readings, and as a stream."""

from __future__ import annotations

import random
import tempfile
from datetime import datetime, timedelta

import pyarrow.parquet as pq

from carecohort import jobs
from carecohort.plans.episodes import uncontrolled_episodes
from carecohort.sources.store import TableStore
from carecohort.streaming.episode_stream import EPISODES, start_episode_stream
from carecohort.tables import load_tables

COLUMNS = ("patient_id", "episode_start", "last_uncontrolled", "readings", "highest_systolic", "controlled_on")


def found(episodes):
    return sorted((tuple(r[c] for c in COLUMNS) for r in episodes.collect()), key=str)


def walk(readings):
    """Episodes by walking over each patient's readings in order."""
    episodes, current = [], None
    for patient, date, systolic, diastolic in sorted(readings, key=lambda r: r[:2]):
        if current and current[0] != patient:
            current = None
        if (systolic or 0) >= 140 or (diastolic or 0) >= 90:
            if current is None:
                current = [patient, date, date, 0, None, None]
                episodes.append(current)
            current[2], current[3] = date, current[3] + 1
            current[4] = max((x for x in (current[4], systolic) if x is not None), default=None)
        elif systolic is not None and diastolic is not None:
            if current:
                current[5] = date
            current = None
    return sorted(map(tuple, episodes), key=str)


def test_episodes_equal_a_walk_over_the_readings(spark):
    pick, day = random.Random(5), datetime(2025, 1, 1)
    readings = [
        (patient, day + timedelta(days=k), pick.choice([None, 120, 139, 140, 155]), pick.choice([None, 70, 89, 90]))
        for patient in range(40)
        for k in pick.sample(range(400), pick.randrange(12))
    ]
    table = spark.createDataFrame(readings, "patient_id long, encounter_date timestamp_ntz, systolic_bp int, diastolic_bp int")
    assert found(uncontrolled_episodes(table)) == walk(readings)


def test_stream_equals_batch_however_uploads_are_grouped(spark, sf0001):
    t, root = load_tables(spark, sf0001), tempfile.mkdtemp(prefix="episodes-")
    rows = pq.read_table(f"{sf0001}/line_list.parquet")
    third = rows.num_rows // 3

    def arrive(name, part):
        pq.write_table(part, f"{root}/uploads-{name}.parquet")

    def run(files=None):
        start_episode_stream(spark, f"{root}/uploads-*", t, f"{root}/tables", f"{root}/checkpoint", files).awaitTermination()
        return found(TableStore(spark, f"{root}/tables").read(EPISODES))

    # late uploads first, one file at a time; then a stop, and the rest with one upload delivered twice
    arrive("3", rows.slice(2 * third))
    arrive("1", rows.slice(0, third))
    partial = run(1)
    arrive("2", rows.slice(third, third))
    arrive("2-again", rows.slice(third, third))
    want = found(uncontrolled_episodes(jobs.line_list_blood_pressures(spark, sf0001)))
    assert run() == want != partial
    assert run() == want
