"""Companies with several accounts, on names made up for the test."""

import datetime as dt

from cohortwise.operators.companies import company_accounts
from cohortwise.sources.schemas import CUSTOMERS, REVENUE_EVENTS

D = dt.date


def test_names_and_replacements(spark):
    customers = spark.createDataFrame(
        [
            (1, "Blue  Fern Pty Ltd", "Retail", D(2023, 1, 1), "Growth", 1, D(2023, 5, 1)),
            (2, " blue FERN", "Retail", D(2023, 5, 2), "Growth", 0, None),  # after the first one's loss
            (3, "Blue Fern Inc.", "Retail", D(2023, 5, 1), "Growth", 0, None),  # on that very day
            (4, "Ash Ltd", "Retail", D(2023, 5, 1), "Growth", 1, D(2023, 4, 1)),  # lost before its own signup
            (5, "Ash", "Retail", D(2023, 3, 1), "Growth", 0, None),
            (6, "Ltd", "Retail", D(2023, 3, 1), "Growth", 0, None),
            (7, " \t", "Retail", D(2023, 3, 1), "Growth", 0, None),
            (8, "", "Retail", D(2023, 3, 1), "Growth", 0, None),
            (9, None, "Retail", D(2023, 3, 1), "Growth", 0, None),
        ],
        CUSTOMERS,
    )
    rows = company_accounts(customers, spark.createDataFrame([], REVENUE_EVENTS)).orderBy("first_customer_id").collect()
    assert [tuple(r) for r in rows] == [(1, "Blue  Fern Pty Ltd", 3, 1, 1, 0), (4, "Ash Ltd", 2, 1, 0, 0)]
