"""DataFrame -> DataFrame steps.  None collects rows to the driver."""
