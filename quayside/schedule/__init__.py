"""Holiday calendars, business-day arithmetic and job business dates."""
