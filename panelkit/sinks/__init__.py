"""Writers for exports, bulk request files, document stores and quarantined rows."""
