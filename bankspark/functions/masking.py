"""Role-dependent masks for personal data.

Each mask is a ``Column`` function of the stored value and a role name. Roles
are matched by exact name with no inheritance. A masked copy is a publishing
projection, not an access-control boundary.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Roles that see each kind of value in clear.
SIN_CLEAR_ROLES = ("COMPLIANCE_OFFICER",)
EMAIL_CLEAR_ROLES = ("COMPLIANCE_OFFICER",)
PHONE_CLEAR_ROLES = ("COMPLIANCE_OFFICER", "DATA_ENGINEER", "SYSADMIN")
PHONE_PARTIAL_ROLES = ("RISK_MANAGER",)

# A role with no clearance: every mask applies in full.
RESTRICTED_ROLE = "PUBLIC"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def mask_sin(col: Column | str, role: str) -> Column:
    """'XXX-XXX-' and the last three characters; clear for compliance."""
    c = _c(col)
    if role in SIN_CLEAR_ROLES:
        return c
    return F.concat(F.lit("XXX-XXX-"), F.right(c, F.lit(3)))


def mask_email(col: Column | str, role: str) -> Column:
    """First two characters, '****' and the last '@' with the domain.

    An email with fewer than two characters before its last '@', or with a line
    break, becomes '****'. Null stays null.
    """
    c = _c(col)
    if role in EMAIL_CLEAR_ROLES:
        return c
    at_from_end = F.instr(F.reverse(c), "@")
    last_at = F.length(c) - at_from_end + 1
    maskable = (at_from_end > 0) & (last_at > 2) & ~c.rlike("[\\n\\r]")
    masked = F.concat(F.substring(c, 1, 2), F.lit("****"), c.substr(last_at, F.length(c)))
    return F.when(c.isNull(), F.lit(None).cast("string")) \
        .when(maskable, masked).otherwise(F.lit("****"))


def mask_phone(col: Column | str, role: str) -> Column:
    """Clear for compliance, engineering and admin; last four digits for risk
    managers; 'XXX-XXX-XXXX' for everyone else, even when the phone is null."""
    c = _c(col)
    if role in PHONE_CLEAR_ROLES:
        return c
    if role in PHONE_PARTIAL_ROLES:
        return F.concat(F.lit("XXX-XXX-"), F.right(c, F.lit(4)))
    return F.lit("XXX-XXX-XXXX")


# Mask kinds by function, and the columns each published table binds them to.
MASKS = {"sin": mask_sin, "email": mask_email, "phone": mask_phone}
STAGED_POLICIES = {"sin": "sin", "email": "email"}
RAW_POLICIES = {"sin": "sin", "email": "email", "phone": "phone"}


def apply_masking(df, policies: dict, role: str):
    """Bind masks to columns for ``role``: ``policies`` maps a column to a mask kind."""
    return df.withColumns({col: MASKS[kind](col, role) for col, kind in policies.items()})
