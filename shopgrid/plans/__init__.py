"""Jobs of the retail warehouse and its reports, as DataFrame plans."""
