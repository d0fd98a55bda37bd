"""Spreadsheet header mappings for site uploads and exported bills."""

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class SheetLayout:
    """Mapping of column names to spreadsheet headers for one upload type.

    Attributes:
        table: The landing table that the rows are loaded into.
        required: Required headers. An upload missing any of them is rejected.
        optional: Headers that are recognized but not required.
        rate_layout: For a timesheet, the layout of the rate card used to price it.
    """

    table: str
    required: Mapping[str, str]
    optional: Mapping[str, str] = field(default_factory=dict)
    rate_layout: str | None = None

    @property
    def known(self) -> dict[str, str]:
        """All required and optional headers, keyed by column name."""
        return {**self.required, **self.optional}

    @property
    def forbidden(self) -> list[str]:
        """Rate card headers that a timesheet must not contain. The building header is allowed in both."""
        rate_headers = (
            SHEET_LAYOUTS[self.rate_layout].required if self.rate_layout else {}
        )
        return [
            header for column, header in rate_headers.items() if column != "building"
        ]


# Headers shared by multiple layouts.
_JOB_HEADERS = {
    "full_name": "Full Name",
    "department": "Department",
    "job_position": "Position",
}
_PAY_HEADERS = {
    "pay_rate": "Original Pay Rate",
    "updated_pay_rate": "Updated Base Pay Rate",
    "markup_rate": "Markup Rate",
}
_NOTE_HEADERS = {"shift_name": "Shift", "remarks": "Remarks"}

# Layouts for the six supported upload types.
SHEET_LAYOUTS = {
    "west_attendance": SheetLayout(
        table="attendance",
        required={
            "warehouse_no": "warehouseNo",
            "group_name": "groupName",
            "employee_no": "employeeNo",
            "agency": "companyShortName",
            "last_name": "lastName",
            "first_name": "firstName",
            "worked_hours": "allTime",
            "work_date": "checkDate",
        },
    ),
    "west_rates": SheetLayout(
        table="rates",
        required={
            "employee_no": "employeeNo",
            **_JOB_HEADERS,
            **_PAY_HEADERS,
            "bill_rate": "Base Markup",
            "bill_ot_rate": "BaseOT Markup",
            "bonus_rate": "Bonus Markup",
            "bonus_ot_rate": "Bonus OT Markup",
        },
    ),
    "east_timesheets": SheetLayout(
        table="timesheets",
        required={
            "building": "Building",
            "agency": "Agency",
            "last_name": "Workers' Last Name",
            "first_name": "Workers' First Name",
            "full_name": "Workers' Full Name",
            "weekly_total": "Weekly Total",
        },
        optional=_NOTE_HEADERS,
        rate_layout="east_rates",
    ),
    "east_rates": SheetLayout(
        table="rates",
        required={
            "building": "Building",
            **_JOB_HEADERS,
            **_PAY_HEADERS,
            "updated_ot_rate": "OT Rate",
            "bill_rate": "Pay Rate w/ Markup",
            "bill_ot_rate": "OT w/ Markup",
            "bonus_rate": "Bonus w/ Markup",
            "bonus_ot_rate": "Bonus OT w/ Markup",
        },
    ),
    "rounded_timesheets": SheetLayout(
        table="timesheets",
        required={
            "building": "Building",
            "last_name": "Worker's Last Name",
            "first_name": "Worker's First Name",
            "weekly_total": "Weekly Total",
        },
        optional={"agency": "Agency", **_NOTE_HEADERS},
        rate_layout="rounded_rates",
    ),
    "rounded_rates": SheetLayout(
        table="rates",
        required={**_JOB_HEADERS, "pay_rate": "Pay Rate", "markup_rate": "Markup Rate"},
    ),
}

# The (hours, rates) upload layouts for each bill type.
BILL_UPLOADS = {
    "west": ("west_attendance", "west_rates"),
    "east": ("east_timesheets", "east_rates"),
    "rounded": ("rounded_timesheets", "rounded_rates"),
}

# Headers for exported bills. Day columns use their date, and other unmapped columns use their column name.
_AGENCY_BILL_HEADERS = {
    **SHEET_LAYOUTS["east_timesheets"].known,
    **SHEET_LAYOUTS["east_rates"].known,
    "employee_no": "USID #",
    "group_name": "GROUP Name",
    "reg_hours": "Reg Hrs",
    "ot_hours": "OT Hrs",
    "salary": "Salary",
    "bonus": "Bonus",
    "payable": "Payable Salary after markup",
}
_BUILDING_BILL_HEADERS = {
    **SHEET_LAYOUTS["rounded_timesheets"].known,
    **SHEET_LAYOUTS["rounded_rates"].known,
    "reg_hours": "Reg",
    "ot_hours": "OT",
    "ot_rate": "Overtime Rate",
    "bill_rate": "Reg after markup",
    "bill_ot_rate": "OT after markup",
    "salary": "Salary",
    "bill": "Bill after Markup",
}
BILL_HEADERS = {
    "west": _AGENCY_BILL_HEADERS,
    "east": _AGENCY_BILL_HEADERS,
    "rounded": _BUILDING_BILL_HEADERS,
}
