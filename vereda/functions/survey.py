"""Column expressions that decode household survey answers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from vereda import vocabulary
from vereda.functions.codes import decode, expand_two_digit_year

# Column names of the survey questions to extract.
SURVEY_CODES = (
    "p4_4",
    "p4_5c",
    "p4_6",
    "p4_7c",
    "p4_8",
    "p4_9",
    "p4_9c",
    "p4_10_2",
    "cond_resid",
    "doc_mig",
    "ent",
    "tam_loc",
    "tpo_mig",
    "fac_hog",
)


def departure_year() -> Column:
    return expand_two_digit_year("p4_8")


def survey_labels() -> dict[str, Column]:
    """Return label expressions keyed by column name. The survey only covers emigrants from the home country."""
    return {
        "sex": decode("p4_6", vocabulary.SEX_CODES, vocabulary.DEFAULT_SEX),
        "motive": decode("p4_9", vocabulary.MOTIVE_CODES, vocabulary.DEFAULT_MOTIVE),
        "category": decode(
            "p4_9", vocabulary.MOTIVE_CATEGORY_CODES, vocabulary.DEFAULT_CATEGORY
        ),
        "status": decode(
            "cond_resid",
            vocabulary.MIGRATION_STATUS_CODES,
            vocabulary.DEFAULT_SURVEY_STATUS,
        ),
        "socioeconomic_level": decode(
            "tam_loc", vocabulary.SOCIOECONOMIC_LEVEL_CODES, vocabulary.DEFAULT_LEVEL
        ),
        "origin_country": F.lit(vocabulary.HOME_COUNTRY),
        "destination_country": decode(
            "p4_7c", vocabulary.DESTINATION_CODES, vocabulary.DEFAULT_DESTINATION
        ),
    }
