"""Declared types and column policy of the sold and listing extracts.

Raw extracts hold every field as text. The declared type of a column decides how it is
parsed: doubles through the money-tolerant number parser, dates through the multi-format
date parser, ``*YN`` fields as nullable booleans, and everything else as text whose
missing-value tokens become null.
"""

from __future__ import annotations

# Columns read as doubles (money, areas, counts with gaps, coordinates).
DOUBLE_COLUMNS = (
    "ClosePrice", "ListPrice", "OriginalListPrice", "AssociationFee", "BuyerAgencyCompensation",
    "LivingArea", "BuildingAreaTotal", "AboveGradeFinishedArea", "BelowGradeFinishedArea",
    "LotSizeAcres", "LotSizeSquareFeet", "LotSizeArea", "BedroomsTotal", "MainLevelBedrooms",
    "BathroomsTotalInteger", "DaysOnMarket", "YearBuilt", "Stories", "ParkingTotal",
    "GarageSpaces", "CoveredSpaces", "FireplacesTotal", "TaxAnnualAmount", "TaxYear",
    "StreetNumberNumeric", "Latitude", "Longitude",
)

# Columns read as dates.
DATE_COLUMNS = ("CloseDate", "PurchaseContractDate", "ListingContractDate", "ContractStatusChangeDate")

# Columns that stay as they are (already typed in the landed tables).
KEEP_COLUMNS = ("source_file", "ListingKey", "ListingKeyNumeric")

# Category columns filled with 'Unknown' by cleaning, in cleaning order.
CATEGORY_COLUMNS = (
    "PropertySubType", "CountyOrParish", "City", "PostalCode", "MLSAreaMajor", "ListOfficeName",
    "BuyerOfficeName", "ListAgentFirstName", "ListAgentLastName", "BuyerAgentFirstName",
    "BuyerAgentLastName", "MlsStatus", "StandardStatus",
)

# Columns kept by the sparsity drop whatever their null share (the analysis-ready core).
PROTECTED_COLUMNS = (
    "source_file", "ListingKey", "ListingId", "PropertyType", "PropertySubType", "MlsStatus",
    "CloseDate", "PurchaseContractDate", "ListingContractDate", "ContractStatusChangeDate",
    "ClosePrice", "ListPrice", "OriginalListPrice", "LivingArea", "LotSizeAcres",
    "LotSizeSquareFeet", "BedroomsTotal", "BathroomsTotalInteger", "DaysOnMarket", "YearBuilt",
    "Latitude", "Longitude", "CountyOrParish", "City", "PostalCode", "MLSAreaMajor",
    "ListAgentFirstName", "ListAgentLastName", "ListAgentFullName", "BuyerAgentFirstName",
    "BuyerAgentLastName", "BuyerAgentFullName", "ListOfficeName", "BuyerOfficeName",
    "year_month", "rate_30yr_fixed",
)

# Address, contact and metadata columns dropped from the cleaned table when present.
LISTED_DROP_COLUMNS = (
    "UnparsedAddress", "StreetNumberNumeric", "StreetName", "StreetNumber", "StreetSuffix",
    "UnitNumber", "ListAgentEmail", "BuyerAgentEmail", "CoListAgentEmail", "CoBuyerAgentEmail",
    "OriginatingSystemName", "OriginatingSystemSubName", "SourceSystemName", "SourceSystemKey",
    "BuyerAgencyCompensation", "BuyerAgencyCompensationType", "CoListAgentFirstName",
    "CoListAgentLastName", "CoListOfficeName", "CoBuyerAgentFirstName", "CoBuyerAgentLastName",
    "CoBuyerOfficeName", "BusinessType",
)

SPARSE_REASON = "more than 90% missing and not a core field"
LISTED_REASON = "not needed for aggregate market analysis or privacy/metadata field"
SPARSE_THRESHOLD = 0.9

# Suffix the listing files give the second copy of a repeated header name.
REPEAT_SUFFIX = "_1"


def declared_type(name: str) -> str:
    """The Spark SQL type a raw extract column is parsed into."""
    if name in ("ListingKey", "ListingKeyNumeric"):
        return "bigint"
    if name in DOUBLE_COLUMNS:
        return "double"
    if name in DATE_COLUMNS:
        return "date"
    if name.endswith("YN"):
        return "boolean"
    return "string"
