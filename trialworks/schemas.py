"""Column layouts and value domains of the two registers.

The trial registry export has 14 tab-separated fields and the penalty register 34
comma-separated fields. Everything here is plain data so that the cleaning code, the
reports and the tests share one definition.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Output column names of a clean trial row, in field order (fields 1-14 of a line).
TRIAL_COLUMNS = [
    "id",
    "study_title",
    "acronym",
    "status",
    "conditions",
    "interventions",
    "sponsor",
    "collaborators",
    "enrollment",
    "funder_type",
    "type",
    "study_design",
    "start",
    "completion",
]

# Number of fields a registry data line must have to be kept.
TRIAL_WIDTH = len(TRIAL_COLUMNS)

# A study id has exactly this many characters (code points), e.g. NCT + 8 digits.
TRIAL_ID_LENGTH = 11

# Registry status codes; anything else (including NULL) is a domain violation.
TRIAL_STATUSES = [
    "ACTIVE_NOT_RECRUITING",
    "APPROVED_FOR_MARKETING",
    "AVAILABLE",
    "COMPLETED",
    "ENROLLING_BY_INVITATION",
    "NO_LONGER_AVAILABLE",
    "NOT_YET_RECRUITING",
    "RECRUITING",
    "SUSPENDED",
    "TEMPORARILY_NOT_AVAILABLE",
    "TERMINATED",
    "UNKNOWN",
    "WITHDRAWN",
    "WITHHELD",
]

# Allowed study types; NULL is allowed as well.
TRIAL_TYPES = ["EXPANDED_ACCESS", "INTERVENTIONAL", "OBSERVATIONAL"]

# Rejection reasons of the trial cleaning, in the order the rules are tested.
TRIAL_REJECT_REASONS = ["bad_id", "short_row", "bad_start", "bad_completion"]

# Output column names of a clean penalty row, in field order (fields 1-34 of a record).
PENALTY_COLUMNS = [
    "company",
    "parent_company",
    "penalty_amount",
    "subtraction_from_penalty",
    "penalty_amount_adjusted_for_eliminating_multiple_counting",
    "penalty_year",
    "penalty_date",
    "offense_group",
    "primary_offense",
    "secondary_offense",
    "description",
    "level_of_government",
    "action_type",
    "agency",
    "civil_criminal",
    "prosecution_agreement",
    "court",
    "case_id",
    "private_litigation_case_title",
    "lawsuit_resolution",
    "facility_state",
    "city",
    "address",
    "zip",
    "naics_code",
    "naics_translation",
    "hq_country_of_parent",
    "hq_state_of_parent",
    "ownership_structure",
    "parent_company_stock_ticker",
    "major_industry_of_parent",
    "specific_industry_of_parent",
    "info_source",
    "notes",
]

PENALTY_WIDTH = len(PENALTY_COLUMNS)

# Optional penalty columns whose blank values are marked with the text 'None'.
PENALTY_FILLED_COLUMNS = [
    "secondary_offense",
    "description",
    "agency",
    "prosecution_agreement",
    "court",
    "case_id",
    "private_litigation_case_title",
    "lawsuit_resolution",
    "facility_state",
    "city",
    "address",
    "zip",
    "naics_code",
    "naics_translation",
    "hq_state_of_parent",
    "parent_company_stock_ticker",
    "info_source",
    "notes",
]

# The marker written into blank optional penalty fields.
BLANK_MARKER = "None"

# Penalty amount columns that hold money text such as "$1,234,567".
PENALTY_AMOUNT_COLUMNS = [
    "penalty_amount",
    "subtraction_from_penalty",
    "penalty_amount_adjusted_for_eliminating_multiple_counting",
]

ADJUSTED_AMOUNT = "penalty_amount_adjusted_for_eliminating_multiple_counting"

# Columns of a raw line table: one physical line of an export file per row.
LINE_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("file_modified", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

CLEAN_TRIALS_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in TRIAL_COLUMNS]
)

CLEAN_PENALTIES_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in PENALTY_COLUMNS]
)
