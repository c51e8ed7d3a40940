"""Codes of re-quote requests and what they stand for.

The names are spelt as the quoting side expects them, oddities included.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Owner codes of the request, by declared ownership; other values have none.
OWNER_CODES = {
    "1": "1_PR",
    "1_leased_private": "4_LP",
    "2": "2_SP",
    "3": "3_CO",
    "4": "4_LC",
    "6": "6_FP",
    "7": "7_CL",
    "8": "8_FC",
    "9": "9_CS",
    "9_society_club": "9_OT",
    "E": "E_CP",
    "H": "H_FO",
    "H_sibling": "H_FS",
}
# Keeper codes differ in one value.
KEEPER_CODES = OWNER_CODES | {"1_leased_private": "1_LP"}

# Who an owner or keeper code stands for.
OWNERS = {
    "1_PR": "Proposer",
    "4_LP": "Leased - private",
    "1_LP": "Leased - private",
    "2_SP": "Spouse",
    "3_CO": "Company",
    "4_LC": "Leased - company",
    "6_FP": "Parent",
    "7_CL": "Common Law Partner",
    "8_FC": "Son/Daughter",
    "9_CS": "Society / Club",
    "9_OT": "Other",
    "E_CP": "Civil Partner",
    "H_FS": "Brother / Sister",
    "H_FO": "Other Family Member",
}
TITLES = {
    "003": "Mr",
    "004": "MRS",
    "005": "Ms",
    "002": "Miss",
    "3_dr": "Dr -Male",
    "5_dr_female": "Dr- Female",
}
MARITAL_STATUSES = {
    "D": "Divorced",
    "M": "Married",
    "C": "Common Law",
    "A": "Seperated",
    "B": "Civil Partnered",
    "S": "Single",
    "W": "Widowed",
    "P": "Partner",
}
# Relationship of a driver to the proposer.
RELATIONSHIPS = {
    "P": "Proposer",
    "S": "Spouse",
    "J": "Civil Partner",
    "W": "Common law Partner",
    "M": "Parent",
    "O": "Son/Daughter",
    "A": "Brother / Sister",
    "F": "Other family member",
    "C": "Business partner",
    "E": "Employee",
    "B": "Employer",
    "U": "Other / No Relation",
}
# Licence types have a short and a long code each.
LICENCE_TYPES = {
    "F_FM": "Full UK - Manual",
    "F_uk_manual": "Full UK - Manual",
    "F_FA": "Full UK - Auto",
    "F_uk_auto": "Full UK - Auto",
    "F_FI": "Full UK - IAM",
    "F_uk_iam": "Full UK - IAM",
    "F_FP": "Full UK - Pass Plus",
    "F_uk_pass_plus": "Full UK - Pass Plus",
    "E_FE": "Full EU",
    "F_full_eu": "Full EU",
    "H_FN": "Full European (non EU)",
    "H_full_non_eu": "Full European (non EU)",
    "N_FW": "Full International",
    "N_full_international": "Full International",
    "P_PU": "Provisional UK",
    "P_provisional_uk": "Provisional UK",
    "O_PE": "Provisional EU",
    "O_provisional_eu": "Provisional EU",
    "U_PN": "Provisional European (non EU)",
    "U_provisional_noneu": "Provisional European (non EU)",
    "0_PW": "Provisional International",
    "0_provisional_inter": "Provisional International",
}


def recode(c: Column, codes: dict[str, str]) -> Column:
    """The value listed for a code; NULL for a code without one."""
    return F.try_element_at(F.create_map(*[F.lit(x) for pair in codes.items() for x in pair]), c)
