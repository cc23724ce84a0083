"""Entity resolution: matching records that refer to the same company or person despite name variations."""
