"""Default parameters for the built-in queries."""

from datetime import date, datetime

# Business date used to resolve relative periods.
TODAY = date(2026, 10, 25)
LAST_CLOSED_MONTH = date(2026, 9, 1)
# When the layers were last published; they do not yet include rows loaded since then.
LAST_PUBLISHED = datetime(2026, 10, 1)
# Train/test split date: classifiers are trained on earlier questions and evaluated on the rest.
TRAIN_BEFORE = date(2026, 8, 1)

MAIN_FACTORY = "本社第一工場"
MAIN_PRODUCTS = ("射出部材P01", "射出部材P02")
MAIN_CUSTOMER = "納入先01株式会社"
