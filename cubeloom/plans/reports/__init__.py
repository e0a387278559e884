"""Finance and staffing management reports. No report aggregates across versions."""
