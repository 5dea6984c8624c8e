"""Reports on the offer, the roster and the school year. They read the inputs without publishing any output."""
