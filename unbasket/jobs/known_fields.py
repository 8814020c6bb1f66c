"""Study-specific IDs, codes and table names used by the analysis jobs."""

# Basket field IDs.
SEX, CENTRE = 1101, 1104
VISIT_DATE = 2101
CHECK_IN_TIME = 2102
AGE = 2103
RECEPTION_NOTE = 2104
CUFF_OPERATOR = 2201
HEIGHT, WEIGHT, WAIST = 2301, 2302, 2303
SYSTOLIC = 2401
DIASTOLIC = 2402
PULSE = 2403
CUFF_SERIAL = 2404
TOBACCO_USE = 3101
BLOOD_ASSAYS = range(4101, 4113)
GENE_AXIS, GENE_AXIS_INDEXES = 4201, range(1, 11)
KIN_PAIR = 4301
DIAGNOSIS_COUNT, DIAGNOSIS_SUMMARY = 5101, 5201

# Codings, codes and categories.
SEX_CODING = 1
CENTRE_CODING = 2
JOB_CODING = 9
DIAGNOSIS_CODING = 16
CURRENT_SMOKER = 2
QUESTIONNAIRE = 30

# Staged tables.
DIAGNOSES_TABLE = "hospital_diagnoses"
DEATHS_TABLE = "registry_deaths"
PRESCRIPTIONS_TABLE = "practice_prescriptions"
PRACTICE_TESTS_TABLE = "practice_tests"
WRISTBAND_DAYS_TABLE = "wristband_days"
ACHES_TABLE = "postal_aches"
LETTERS_TABLE = "postal_letters"
