"""Domain constants: allowed values, survey codebooks, risk keywords and seed data."""

# The warehouse's primary country and the default country for comparisons.
HOME_COUNTRY = "Mexico"
HOME_CODE = "MX"
HOME_REGION = "Americas"
PEER_COUNTRY = "Cuba"

# The analysis period. Incident reports start one year earlier; published indicators end one year earlier.
FIRST_YEAR = 2015
LAST_YEAR = 2024
FIRST_INCIDENT_YEAR = 2014
INDICATOR_YEARS = range(2015, 2024)

# The series code for net migration in indicator files and requests.
NET_MIGRATION_SERIES = "SM.POP.NETM"

# Source labels for loaded statistics.
ASYLUM_SOURCE = "UNHCR"
GENERAL_SOURCE = "IOM / World Data"

UNKNOWN = "Unknown"

# Allowed values, in report sort order.
SEXES = ("Male", "Female", "Other")
STATUSES = ("In transit", "Established", "Returned", "Deported")
RISK_TYPES = ("Physical", "Legal", "Economic", "Social")
IMPACT_TYPES = ("Social", "Economic")
ACTIONS = ("Insert", "Update", "Delete")

# Defaults for missing or invalid values.
DEFAULT_AGE = 28
DEFAULT_SEX = "Other"
DEFAULT_LEVEL = "Middle"
DEFAULT_MOTIVE = "Other"
DEFAULT_CATEGORY = "Social"
DEFAULT_DESTINATION = "Other"
DEFAULT_SURVEY_STATUS = "Established"
DEFAULT_RISK_TYPE = "Physical"
DEFAULT_IMPACT_TYPE = "Social"

INITIAL_STATUS = "In transit"
MAX_AGE = 120

# Household survey codebooks.
SEX_CODES = {1: "Male", 2: "Female"}
MIGRATION_STATUS_CODES = {1: "Established", 2: "Returned"}
RETURNED_STATUS_CODE = 2
SOCIOECONOMIC_LEVEL_CODES = {
    1: "Upper-Middle",
    2: "Middle",
    3: "Lower-Middle",
    4: "Low",
}
MOTIVE_CODES = {
    1: "Job search",
    2: "Family reunification",
    3: "Access to education",
    4: "Political persecution",
    5: "Violence or insecurity",
    6: "Better quality of life",
    7: "Access to healthcare",
    8: "Other",
    9: "Not specified",
}
MOTIVE_CATEGORY_CODES = {
    1: "Economic",
    2: "Social",
    3: "Social",
    4: "Political",
    5: "Security",
    6: "Economic",
    7: "Social",
    8: "Other",
    9: "Other",
}
DESTINATION_CODES = {
    101: "Mexico",
    201: "Guatemala",
    202: "Belize",
    203: "Honduras",
    204: "El Salvador",
    205: "Nicaragua",
    206: "Costa Rica",
    207: "Panama",
    221: "Other Central America",
    301: "United States",
    302: "Canada",
    303: "Puerto Rico",
    401: "Cuba",
    403: "Dominican Republic",
    408: "Haiti",
    413: "Jamaica",
    415: "Trinidad and Tobago",
    416: "Barbados",
    418: "Other Caribbean",
    419: "Bahamas",
    424: "Aruba",
    501: "Colombia",
    502: "Venezuela",
    503: "Guyana",
    504: "Ecuador",
    505: "Peru",
    506: "Bolivia",
    507: "Chile",
    508: "Argentina",
    509: "Uruguay",
    510: "Paraguay",
    511: "Brazil",
}

# Keywords that map a cause of death to a risk type. The first matching type takes precedence.
RISK_KEYWORDS = {
    "Physical": (
        "drown",
        "water",
        "vehicle",
        "accident",
        "exposure",
        "heat",
        "hypotherm",
        "shoot",
        "violen",
        "attack",
        "murder",
        "assault",
    ),
    "Legal": ("detain", "deport", "legal"),
    "Economic": ("exploit", "labour", "work"),
}

# The standard causes of death. A risk label may be a comma-separated list of them.
ATOMIC_RISKS = (
    "Drowning",
    "Violence",
    "Sickness / lack of access to adequate healthcare",
    "Vehicle accident / death linked to hazardous transport",
    "Harsh environmental conditions / lack of adequate shelter, food, water",
    "Accidental death",
    "Mixed or unknown",
)

# Seed data for lookup tables, in ID order, for installations that do not supply their own.
SEED_LEVELS = ("Low", "Lower-Middle", "Middle", "Upper-Middle", "High")
SEED_MOTIVES = {
    "Economic": ("Job search", "Better quality of life", "Extreme poverty"),
    "Political": ("Political persecution", "Armed conflict", "Lack of freedoms"),
    "Security": (
        "Violence or insecurity",
        "Organized crime violence",
        "Direct threats",
    ),
    "Social": (
        "Family reunification",
        "Access to education",
        "Access to healthcare",
        "Other",
        "Not specified",
    ),
}
SEED_RISKS = {
    "Physical": (
        "Dangerous border crossings",
        "Dehydration and heat exposure",
        "Drowning",
    ),
    "Legal": ("Immigration detention", "Deportation"),
    "Economic": ("Labor exploitation", "Extortion by criminal groups"),
    "Social": ("Discrimination and xenophobia", "Family separation"),
}
SEED_IMPACTS = {
    "Social": (
        "Increased demand for healthcare services",
        "Greater cultural diversity in host communities",
        "Pressure on local education systems",
    ),
    "Economic": (
        "Labor force contribution to productive sectors",
        "Remittances sent to countries of origin",
        "Increased housing demand",
    ),
}
MOTIVE_CATEGORIES = tuple(SEED_MOTIVES)
