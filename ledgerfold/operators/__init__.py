"""Generic DataFrame operators, independent of the auction, fuel, staff and contact domains.

Column names are interpolated into SQL expressions without quoting, so they must be plain identifiers. Names with
a leading underscore are reserved for the operators' temporary columns.
"""
