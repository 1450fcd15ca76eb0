"""Jobs over the listing service's tables: typing, cleaning, reports, market figures."""
