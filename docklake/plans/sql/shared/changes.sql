-- A level minus the level of the slot just before.
SELECT later.*, later.bikes - earlier.bikes AS change
FROM levels later
JOIN levels earlier ON earlier.station_id = later.station_id AND earlier.slot = later.slot - 1
