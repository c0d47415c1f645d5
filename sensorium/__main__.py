"""``python -m sensorium JOB ...``; see :mod:`sensorium.launch`."""

from sensorium.launch import main

if __name__ == "__main__":
    main()
