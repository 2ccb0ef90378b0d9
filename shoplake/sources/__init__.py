"""Reading landed inputs and writing lake layers and reports."""
