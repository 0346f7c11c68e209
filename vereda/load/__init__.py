"""Load stage: assign surrogate keys to cleaned rows and build the warehouse tables."""
