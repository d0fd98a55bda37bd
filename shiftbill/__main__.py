from shiftbill.cli import main

raise SystemExit(main())
