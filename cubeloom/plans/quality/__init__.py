"""Data quality audits that find malformed, inconsistent or implausible data in the export."""
