"""Jobs for each warehouse layer (stage, detail store and marts), and the nightly pipeline that runs all three."""
