"""Screening, flattening, validation and export of FHIR bundles."""
