"""Band dimensions and the fixed layout of the census files.

A dimension is data, not code: the same commuter-share logic runs for the age
and the earnings bands by looking up column names, field positions and labels
here.
"""

from __future__ import annotations

from dataclasses import dataclass

# Geocode hierarchy: a 15-character block code whose first 2 characters name a
# state, first 5 a county and first 11 a census tract.
BLOCK_LENGTH = 15
TRACT_LENGTH = 11
COUNTY_LENGTH = 5
STATE_LENGTH = 2

# A raw flow line has exactly this many comma-separated fields; residence lines
# have more.  The header of either file carries this text in its first field.
OD_WIDTH = 13
HEADER_MARK = "geocode"

# Field positions of the male and female counts in a residence line, and the
# width a line needs to hold both.
MALE_POSITION = 40
FEMALE_POSITION = 41
GENDER_WIDTH = 42

# County the gender job reports on by default (Chester County, Pennsylvania).
DEFAULT_COUNTY = "42029"

# Key under which the gender job writes its (male, female) pair.
GENDER_LABEL = "Male to Female Ratio:"

# Column order of the origin-destination table as delivered.
OD_COLUMNS = (
    "w_geocode", "h_geocode", "S000",
    "SA01", "SA02", "SA03",
    "SE01", "SE02", "SE03",
    "SI01", "SI02", "SI03",
    "createdate",
)
OD_COUNT_COLUMNS = OD_COLUMNS[2:12]

# Column order of the residence-area table as delivered (53 columns).
RAC_COLUMNS = (
    ("h_geocode", "C000", "CA01", "CA02", "CA03", "CE01", "CE02", "CE03")
    + tuple(f"CNS{i:02d}" for i in range(1, 21))
    + tuple(f"CR{i:02d}" for i in range(1, 8))
    + ("CT01", "CT02", "CD01", "CD02", "CD03", "male", "female")
    + tuple(f"CFA{i:02d}" for i in range(1, 6))
    + tuple(f"CFS{i:02d}" for i in range(1, 6))
    + ("createdate",)
)
RAC_COUNT_COLUMNS = RAC_COLUMNS[1:52]


@dataclass(frozen=True)
class BandDimension:
    """One way of splitting workers into three bands.

    ``od_columns``/``rac_columns`` name the band counts in the typed tables,
    ``od_positions``/``rac_positions`` locate them in raw lines, ``labels`` are
    the result keys and ``aliases`` the plain names used by column selection.
    """

    name: str
    od_columns: tuple[str, str, str]
    rac_columns: tuple[str, str, str]
    od_positions: tuple[int, int, int]
    rac_positions: tuple[int, int, int]
    labels: tuple[str, str, str]
    aliases: tuple[str, str, str]


# Age bands: 29 or younger, 30 to 54, 55 or older.
AGE = BandDimension(
    name="age",
    od_columns=("SA01", "SA02", "SA03"),
    rac_columns=("CA01", "CA02", "CA03"),
    od_positions=(3, 4, 5),
    rac_positions=(2, 3, 4),
    labels=("ages_lower", "ages_middle", "ages_upper"),
    aliases=("young", "middle", "old"),
)

# Earnings bands: low, middle, high.
SALARY = BandDimension(
    name="salary",
    od_columns=("SE01", "SE02", "SE03"),
    rac_columns=("CE01", "CE02", "CE03"),
    od_positions=(6, 7, 8),
    rac_positions=(5, 6, 7),
    labels=("Salary Range 1", "Salary Range 2", "Salary Range 3"),
    aliases=("poor", "middle", "rich"),
)

DIMENSIONS = {AGE.name: AGE, SALARY.name: SALARY}


def dimension(name_or_dim: str | BandDimension) -> BandDimension:
    """Resolve ``"age"``/``"salary"`` (or a dimension) to a dimension."""
    if isinstance(name_or_dim, BandDimension):
        return name_or_dim
    try:
        return DIMENSIONS[name_or_dim]
    except KeyError:
        raise ValueError(f"unknown band dimension {name_or_dim!r}") from None
