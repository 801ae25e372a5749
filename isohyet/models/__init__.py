"""Weather models, each trained on observations before a cutoff date and evaluated on later ones."""

from datetime import date

DEFAULT_CUTOFF = date(2023, 8, 15)
