"""A synthetic dataset, small enough to verify by hand, where lake and stream outputs differ."""

from pathlib import Path

from podiumflow import domain

BIO_HEADER = "athlete_id,sex,country_noc,height,weight"
BIO = [
    (1, "Male", "UKR", "180", "80"),
    (2, "Male", "UKR", "190", "90"),
    (3, "Female", "POL", "170", "60-65"),
    (4, "Female", "POL", None, "55"),
    (5, "Female", "USA", "160", "50"),
]
RESULT_HEADER = "result_id,athlete_id,sport,medal,country_noc"
RESULTS = [
    (10, 1, "Judo", "Gold", "UKR"),
    (10, 1, " JUDO ", "gold", "UKR"),
    (11, 2, "Judo", "Gold", "UKR"),
    (12, 1, "Judo", "Gold", "UKR"),
    (13, 2, "Judo", None, "EUN"),
    (14, 3, "Rowing", None, "POL"),
    (15, 4, "Rowing", None, "POL"),
    (16, 99, "Rowing", "Gold", "POL"),
]

# Rows are deduplicated after text normalization, the country comes from the result, and each
# rower contributes one valid measurement.
LAKE_FEATURES = [
    ("judo", "gold", "male", "ukr", 550 / 3, 250 / 3),
    ("judo", None, "male", "eun", 190.0, 90.0),
    ("rowing", None, "female", "pol", 170.0, 55.0),
]
# Text is not normalized, the country comes from the athlete, and both rowers are filtered out.
STREAM_FEATURES = [
    ("Judo", "Gold", "Male", "UKR", 550 / 3, 250 / 3),
    (" JUDO ", "gold", "Male", "UKR", 180.0, 80.0),
    ("Judo", None, "Male", "UKR", 190.0, 90.0),
]


def write_landing(
    landing_dir: Path, tables=(domain.BIO_TABLE, domain.RESULTS_TABLE)
) -> Path:
    """Write the example tables to the landing directory, one CSV file per table."""
    content = {
        domain.BIO_TABLE: (BIO_HEADER, BIO),
        domain.RESULTS_TABLE: (RESULT_HEADER, RESULTS),
    }
    for name in tables:
        header, rows = content[name]
        lines = (
            ",".join("" if value is None else str(value) for value in row)
            for row in rows
        )
        (landing_dir / name).mkdir(parents=True)
        (landing_dir / name / "export.csv").write_text("\n".join([header, *lines]))
    return landing_dir
