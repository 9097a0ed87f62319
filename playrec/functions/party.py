"""The provider's free-text content label.

The warehouse stores the label as free text in many spellings; a provider is
first party when its label contains the three characters ``1st`` in any letter
case, wherever they occur. A label such as ``3rd, was 1st`` is therefore first
party, while ``first party`` or a full-width digit one is not.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

FIRST_PARTY = "1st Party"
THIRD_PARTY = "3rd Party"


def is_first_party(party: Column) -> Column:
    """True when the label contains ``1st`` ignoring case; NULL for a NULL label."""
    return F.lower(party).contains("1st")


def normalize_party(party: Column) -> Column:
    """Canonical label: ``1st Party`` if it holds 1st, else ``3rd Party`` if it holds 3rd,
    else the label unchanged. NULL stays NULL. The 1st test is applied first."""
    lowered = F.lower(party)
    return (F.when(lowered.contains("1st"), F.lit(FIRST_PARTY))
            .when(lowered.contains("3rd"), F.lit(THIRD_PARTY))
            .otherwise(party))
