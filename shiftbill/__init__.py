"""Weekly labour billing on Apache Spark.

Takes clock records or weekly timesheets plus a rate card, and produces priced line items with subtotals and a
total. There are three bill types:

* **West** bills clock records under daily, seventh-day and weekly overtime rules.
* **East** bills weekly timesheets with a weekly overtime threshold, at the rates agreed for each building.
* **Rounded** bills weekly timesheets at the pay rate plus a markup, rounded to cents.
"""

from shiftbill.policy import OvertimePolicy

__all__ = ["OvertimePolicy"]
