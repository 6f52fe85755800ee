"""The chain's rental types, standard prices and period lengths."""

DAILY, MONTHLY = "D", "M"

DAILY_FEE = 500
MONTHLY_FEE = 6000

FIRST_PERIOD_MONTHS = 30
PERIOD_DAYS = 30

# Item names, or item name prefixes, for bill lines.
RENT_ITEM = "Rental Fee"
UTILITY_ITEM = "Utility Cost"
DAMAGE_ITEM = "Property Damage Fee"
MAX_ITEM_NAME_LENGTH = 40

# The status of an unpaid bill line.
PENDING = "Pending"
VOID = "Void"
