"""Period reporting on claims and their budget."""
