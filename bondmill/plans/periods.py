"""Default dates for the predefined queries. The jobs take their dates as arguments."""

from datetime import date

# Last business date in the stored tables.
CLOSING_DAY = date(2024, 12, 31)
# Processing date of the following year's delivery.
DELIVERY_DAY = date(2025, 12, 31)
