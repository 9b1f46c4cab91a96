"""Small sensor dataset covering every data quality issue the schemas allow. All data, including malformed text, is synthetic."""

from __future__ import annotations

import random
from datetime import UTC, datetime
from pathlib import Path

from tests.builders import INF, NAN, at, payload, write_input

SENSORS = (1, 2, 3, 4, 5, 6, -7, 2**40)
DAY = 86_400


def write(output_dir: Path) -> None:
    rng = random.Random(7)
    write_input(output_dir, "readings", _generate_readings(rng))
    write_input(output_dir, "topic_messages", _generate_messages(rng))
    write_input(output_dir, "downsampled_history", _generate_downsampled_rows(rng))
    write_input(output_dir, "window_history", _generate_windows(rng))
    write_input(output_dir, "nodes", _NODES)
    write_input(output_dir, "node_lines", enumerate(_CSV_LINES))
    write_input(output_dir, "inspections", _generate_inspections(rng))


def _generate_temperature(rng: random.Random, sensor: int) -> float:
    """Return a temperature: near zero for sensor 2, constant for sensor 3, and occasionally an error code for the rest."""
    if sensor == 2:
        return round(rng.gauss(0, 0.01), 2)
    if sensor == 3:
        return -19.07
    return (
        rng.choice((-999.0, 6553.5))
        if rng.random() < 0.01
        else round(rng.gauss(31, 0.1), 2)
    )


def _generate_readings(rng: random.Random) -> list[tuple]:
    rows = [
        (
            sensor,
            at(rng.randrange(-half_range, half_range) / 4),
            _generate_temperature(rng, sensor),
        )
        for sensor, half_range in zip(SENSORS, (20, 40, 40, 400, 800, 8, 40, 40))
        for _ in range(400 if sensor == 1 else 40)
    ]
    rows += rows[:10] + [
        (None, at(1), 1.0),
        (1, None, 1.0),
        (9, at(0), 5.0),
        (10, at(0), NAN),
        (11, None, None),
    ]
    rows += [(1, at(2), value) for value in (None, NAN, INF, -INF)]
    rows += [(12, at(seconds), 1.0) for seconds in (0, 10, 20.001, 60)]
    rows += [
        (13, datetime(1969, 12, 31, 23, 59, 58, 250_000, UTC), value)
        for value in (-0.01, -0.02)
    ]
    rng.shuffle(rows)
    return [(3 * seq, *row) for seq, row in enumerate(rows)]


def _generate_messages(rng: random.Random) -> list[tuple]:
    messages = []
    for sensor in (*SENSORS, 1, 1, 1, 1, 1, 1):
        for _ in range(50):
            event_seconds = rng.randrange(-6000, 6000) / 1000
            value = (
                round(rng.gauss(5, 0.01), 4)
                if sensor == 4
                else _generate_temperature(rng, sensor)
            )
            delay = rng.choice((0.1,) * 8 + (-3, 10.5, 700))
            messages.append(
                (at(event_seconds + delay), payload(sensor, at(event_seconds), value))
            )
    messages += [(at(800), body) for _, body in messages[::25]]
    messages += [
        (at(5), payload(1, datetime(1970, 1, 1, tzinfo=UTC), 30)),
        (at(11), payload(20, at(0), 1.0)),
    ]
    messages += [
        (at(11.001), payload(21, at(0), 1.0)),
        (at(900), payload(22, at(900), 1.0)),
    ]
    short_millis = payload(1, at(0), 1).replace(b"000", b"0")
    malformed_payloads = (
        None,
        b"",
        b"\xff\xfe",
        b"[1]",
        b'{"id": 1',
        b"{}",
        b'{"id": 1}',
        short_millis,
    )
    messages += [(at(40 * i), body) for i, body in enumerate(malformed_payloads)]
    messages.sort(key=lambda message: message[0])
    return [
        (2**17 - 300 + i, rng.randrange(2), *message)
        for i, message in enumerate(messages)
    ]


def _generate_downsampled_rows(rng: random.Random) -> list[tuple]:
    rows = [
        (sensor, at(second), at(second + 1), _generate_temperature(rng, sensor))
        for sensor, half_range in zip(SENSORS, (150, 150, 150, 40, 40, 9, 3, 1))
        for second in (
            *range(-half_range, half_range),
            2 * DAY,
            2 * DAY + 61,
            2 * DAY + 123,
        )
        for _ in range(rng.choice((0, 1, 1, 1, 1, 1, 1, 1, 1, 1, 2)))
        if sensor != 4 or not -3 < second < 4
    ]
    rows += rows[::20]
    rows += [
        (None, at(0), at(1), 1.0),
        (1, at(0), at(1), None),
        (14, at(0), at(1), NAN),
        (1, at(3), at(900), INF),
    ]
    rng.shuffle(rows)
    return rows


def _generate_windows(rng: random.Random) -> list[tuple]:
    rows = []
    for sensor in (*SENSORS, *range(30, 36), None):
        for base_start in (-2 * DAY, -DAY, *range(-30, 30, 5), 3_600, 7_200, DAY + 1):
            for _ in range(rng.choice((0, 1, 1, 1, 2))):
                start = base_start + rng.choice((0, 0, 1, 4.5))
                hit_count = rng.choice((0, 0, 1, 2, 3, 12))
                dispersion = rng.choice((0.0, 0.0125, 0.1, 25.0, None, NAN))
                rolling_avg = rng.choice((31.0135, -19.5, None))
                rows.append(
                    (
                        sensor,
                        at(start),
                        at(start + rng.choice((4, -1))),
                        dispersion,
                        rolling_avg,
                        hit_count,
                        hit_count > 1,
                    )
                )
    rows += rows[::15] + [
        (1, None, None, 0.1, 1.0, 5, True),
        (40, None, None, None, None, 2, True),
    ]
    rng.shuffle(rows)
    return rows


def _generate_inspections(rng: random.Random) -> list[tuple]:
    inspections = [
        (sensor, at(seconds))
        for sensor in (*SENSORS, 99)
        for seconds in (-DAY, 0, 0, 5, DAY + 7_200)
    ]
    return [
        (i, *inspection, rng.choice((True, False, None)))
        for i, inspection in enumerate(inspections)
    ]


# Sensors 1 to 4 share a site, 5 and 6 straddle the antimeridian, -7 and 2**40 straddle the North Pole, and 30 to 33 form a chain.
_NODES = (
    (1, 48.0051, 16.0045),
    (1, 48.0051, 16.0045),
    (2, 48.0052, 16.005),
    (2, 50.125, 16.135),
    (3, 48.0055, 16.0052),
    (3, -999.0, 16.0),
    (4, 48.006, 16.006),
    (5, -16.5, 179.9995),
    (6, -16.5, -179.9995),
    (-7, 89.9995, 10.0),
    (2**40, 89.9995, -170.0),
    *((30 + step, -0.003 + 0.0017 * step, -0.0001) for step in range(4)),
    (34, 0.004, -0.0001),
    (35, NAN, 1.0),
    (40, 1.0, None),
    (77, 1.0, 1.0),
    (None, 1.0, 1.0),
)

_CSV_LINES = (
    "id,lat,lon,description",
    "1,48.0051,16.00450,same place",
    ' 2 , -1.5 , "2" ,padded',
    '"3","90","-180","quoted, with a comma"',
    '50,1,1,"a quote that never closes',
    "50,2,2",
    "",
    "  ",
    '"id",lat,lon',
    "51;1;1",
    "52,1",
    "53,91,0",
    "54,1e1,0",
    "55,+1,0",
    "-56,1,1",
    "57,NaN,1",
    "٥٨,1,1",
    "9223372036854775808,1,1",
    "9223372036854775807,0,-0.0,größte",
)
