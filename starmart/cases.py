"""Schema of the epidemic case feed and the star schema built from it.

Column names are Indonesian: tanggal (date), kode (code), nama (name), prov (province), kab
(district), diisolasi (isolated), dikarantina (quarantined), sembuh (recovered), meninggal (died).
"""

from starmart.spec import AreaLevel, StarSpec

DATE = "tanggal"
PROVINCE = AreaLevel("province", code="kode_prov", label="nama_prov")
DISTRICT = AreaLevel("district", code="kode_kab", label="nama_kab", parent=PROVINCE)

# Count columns in feed order. Each holds the number of people who entered that state that day.
COUNT_COLUMNS = (
    "suspect_diisolasi",
    "suspect_discarded",
    "closecontact_dikarantina",
    "closecontact_discarded",
    "probable_diisolasi",
    "probable_discarded",
    "confirmation_sembuh",
    "confirmation_meninggal",
    "suspect_meninggal",
    "closecontact_meninggal",
    "probable_meninggal",
)

CASE_STAR = StarSpec(date=DATE, levels=(PROVINCE, DISTRICT), measures=COUNT_COLUMNS)

# Count columns ordered by case id.
MEASURES = CASE_STAR.measures

TEXT_COLUMNS = (DATE, *CASE_STAR.area_columns)
LOAD_COLUMNS = (*TEXT_COLUMNS, *COUNT_COLUMNS)

# The measure used as "new cases" in curves, alerts and models.
NEW_CASES = "suspect_diisolasi"


def _group_by_status(measures: tuple[str, ...]) -> dict[str, dict[str, str]]:
    grouped: dict[str, dict[str, str]] = {}
    for measure in measures:
        status, _, detail = measure.partition("_")
        grouped.setdefault(status, {})[detail] = measure
    return grouped


# Measures keyed by status, then detail, e.g. STATUS_MEASURES["suspect"]["meninggal"].
STATUS_MEASURES = _group_by_status(MEASURES)

# Detail suffixes for entry into a status, release from it, and death.
ENTRY_DETAILS = ("diisolasi", "dikarantina")
RELEASE_DETAILS = ("discarded", "sembuh")
DEATH_DETAILS = ("meninggal",)


def find_measure(status: str, details: tuple[str, ...]) -> str | None:
    """Return the measure for ``status`` and the first matching detail, or None if none match."""
    measures = STATUS_MEASURES[status]
    return next((measures[detail] for detail in details if detail in measures), None)
