"""Column roles of the loan portfolio tables.

These names describe the lender's ``loan_book`` table; every operator in the
library also accepts other column lists, so any flat table with a binary
outcome can be analysed.
"""

# Outcome column: 1 defaulted, 0 not, null while unknown.
TARGET = "loan_status"

# Key, bookkeeping and free-text columns that must never become model features.
ID_COLUMNS = ("loan_id", "branch_code", "application_ts", "ingested_at", "application_note")

# The eleven borrower attributes used as predictors, in table order.
PREDICTORS = (
    "person_age",
    "person_income",
    "person_home_ownership",
    "person_emp_length",
    "loan_intent",
    "loan_grade",
    "loan_amnt",
    "loan_int_rate",
    "loan_percent_income",
    "cb_person_default_on_file",
    "cb_person_cred_hist_length",
)

NUMERIC_PREDICTORS = (
    "person_age",
    "person_income",
    "person_emp_length",
    "loan_amnt",
    "loan_int_rate",
    "loan_percent_income",
    "cb_person_cred_hist_length",
)

CATEGORICAL_PREDICTORS = (
    "person_home_ownership",
    "loan_intent",
    "loan_grade",
    "cb_person_default_on_file",
)

# Default features of the borrower segmentation.
CLUSTER_FEATURES = ("loan_percent_income", "person_income", "loan_int_rate")

# Version order of ingested loan records: the latest ingestion wins.
LOAN_KEY = "loan_id"
LOAN_VERSION = "ingested_at"

MODEL_NAMES = ("Logistic Regression", "Random Forest")
