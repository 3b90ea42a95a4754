"""Fixed value tables of the broadband data model."""

from __future__ import annotations

# States, DC, territories and a test entry as (FIPS code, USPS abbreviation,
# directory name), in FIPS order.  Directory names use underscores for spaces.
STATES_AND_TERRITORIES: tuple[tuple[str, str, str], ...] = (
    ("01", "AL", "Alabama"),
    ("02", "AK", "Alaska"),
    ("04", "AZ", "Arizona"),
    ("05", "AR", "Arkansas"),
    ("06", "CA", "California"),
    ("08", "CO", "Colorado"),
    ("09", "CT", "Connecticut"),
    ("10", "DE", "Delaware"),
    ("11", "DC", "District_of_Columbia"),
    ("12", "FL", "Florida"),
    ("13", "GA", "Georgia"),
    ("15", "HI", "Hawaii"),
    ("16", "ID", "Idaho"),
    ("17", "IL", "Illinois"),
    ("18", "IN", "Indiana"),
    ("19", "IA", "Iowa"),
    ("20", "KS", "Kansas"),
    ("21", "KY", "Kentucky"),
    ("22", "LA", "Louisiana"),
    ("23", "ME", "Maine"),
    ("24", "MD", "Maryland"),
    ("25", "MA", "Massachusetts"),
    ("26", "MI", "Michigan"),
    ("27", "MN", "Minnesota"),
    ("28", "MS", "Mississippi"),
    ("29", "MO", "Missouri"),
    ("30", "MT", "Montana"),
    ("31", "NE", "Nebraska"),
    ("32", "NV", "Nevada"),
    ("33", "NH", "New_Hampshire"),
    ("34", "NJ", "New_Jersey"),
    ("35", "NM", "New_Mexico"),
    ("36", "NY", "New_York"),
    ("37", "NC", "North_Carolina"),
    ("38", "ND", "North_Dakota"),
    ("39", "OH", "Ohio"),
    ("40", "OK", "Oklahoma"),
    ("41", "OR", "Oregon"),
    ("42", "PA", "Pennsylvania"),
    ("44", "RI", "Rhode_Island"),
    ("45", "SC", "South_Carolina"),
    ("46", "SD", "South_Dakota"),
    ("47", "TN", "Tennessee"),
    ("48", "TX", "Texas"),
    ("49", "UT", "Utah"),
    ("50", "VT", "Vermont"),
    ("51", "VA", "Virginia"),
    ("53", "WA", "Washington"),
    ("54", "WV", "West_Virginia"),
    ("55", "WI", "Wisconsin"),
    ("56", "WY", "Wyoming"),
    ("60", "AS", "American_Samoa"),
    ("64", "FM", "Federated_States_of_Micronesia"),
    ("66", "GU", "Guam"),
    ("68", "MH", "Marshall_Islands"),
    ("69", "MP", "Northern_Mariana_Islands"),
    ("70", "PW", "Palau"),
    ("72", "PR", "Puerto_Rico"),
    ("74", "UM", "U.S._Minor_Outlying_Islands"),
    ("78", "VI", "U.S._Virgin_Islands"),
    ("99", "ZZ", "TestData"),
)

# Technology codes as (code, short name used as profile column, counts toward
# service statistics).
TECHNOLOGIES: tuple[tuple[int, str, bool], ...] = (
    (10, "Copper", True),
    (40, "Cable", True),
    (50, "Fiber", True),
    (60, "GeoSat", False),
    (61, "NGeoSt", False),
    (70, "UnlFWA", False),
    (71, "LicFWA", True),
    (72, "LBRFWA", True),
    (0, "Other", False),
)

TECH_CODES: tuple[int, ...] = tuple(code for code, _, _ in TECHNOLOGIES)
TECH_NAMES: tuple[str, ...] = tuple(name for _, name, _ in TECHNOLOGIES)
# Rated technologies in tie-break order: the first listed wins a tie.
RATED_TECH_CODES: tuple[int, ...] = tuple(c for c, _, q in TECHNOLOGIES if q)

# Customer classes in tie-break order: R residential, B business, X both.
CLASSES: tuple[str, ...] = ("R", "B", "X")
RESIDENTIAL_CLASSES: tuple[str, ...] = ("R", "X")

# File-name technology words of availability files.
FILE_TECH_WORDS: tuple[str, ...] = (
    "Cable",
    "Copper",
    "FibertothePremises",
    "GSOSatellite",
    "LBRFixedWireless",
    "LicensedFixedWireless",
    "NGSOSatellite",
    "Other",
    "UnlicensedFixedWireless",
)

# Availability files: USA_FCC-bdc/<fips>_<abbr>_<Name>/bdc_NN_<Tech>_fixed_broadband.(csv|zip)
AVAILABILITY_DIR = "USA_FCC-bdc"
AVAILABILITY_FILE_REGEX = (
    r"^(?:.*/)?" + AVAILABILITY_DIR + r"/([0-9]{2})_([A-Z]{2})_([^/]+)/"
    r"bdc_[0-9]{2}_(" + "|".join(FILE_TECH_WORDS) + r")_fixed_broadband\.(csv|zip)$"
)
# The same rule split by path segment: state folder and file name.
STATE_FOLDER_REGEX = r"^[0-9]{2}_[A-Z]{2}_.+$"
FILING_NAME_REGEX = (
    r"^bdc_[0-9]{2}_(" + "|".join(FILE_TECH_WORDS) + r")_fixed_broadband\.(csv|zip)$"
)
# Provider lists: bdc_us_provider_list_<L><YY>_<suffix>.(csv|zip)
PROVIDER_FILE_REGEX = r"bdc_us_provider_list_[A-Z][0-9]{2}_(.*)\.(zip|csv)$"
# Census block files: USA_Census/<fips>_<abbr>_<Name>/tl_NN_tabblock20.(shp|zip)
CENSUS_DIR_REGEX = r"USA_Census/([0-9]{2})_([A-Z]{2})_([^/]+)/"
# Path without extension and extension of a census file or a companion of one.
CENSUS_FILE_REGEX = (
    r"^((?:.*/)?USA_Census/[0-9]{2}_[A-Z]{2}_[^/]+/tl_[0-9]{2}_tabblock20)\.(shp|shx|dbf|zip)$"
)

# GeoJSON coordinate reference name of the published layers (NAD83).
CRS_NAME = "urn:ogc:def:crs:EPSG::4269"
SRID = 4269
GEOID_LENGTH = 15
